SELECT CAST(ROW_NUMBER() OVER (ORDER BY business_segment) AS BIGINT) AS business_segment_key, business_segment
FROM (SELECT DISTINCT COALESCE(NORM(business_segment), 'unknown') AS business_segment FROM closed_deals)
