SELECT CAST(ROW_NUMBER() OVER (ORDER BY origin) AS BIGINT) AS origin_key, origin
FROM (SELECT DISTINCT COALESCE(NORM(origin), 'unknown') AS origin FROM marketing_leads)
