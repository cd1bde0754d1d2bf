SELECT CAST(ROW_NUMBER() OVER (ORDER BY lead_type) AS BIGINT) AS lead_type_key, lead_type
FROM (SELECT DISTINCT COALESCE(NORM(lead_type), 'unknown') AS lead_type FROM closed_deals)
