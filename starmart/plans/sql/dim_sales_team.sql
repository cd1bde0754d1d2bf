SELECT CAST(ROW_NUMBER() OVER (ORDER BY sdr_id, sr_id) AS BIGINT) AS sales_team_key, sdr_id, sr_id
FROM (SELECT DISTINCT COALESCE(sdr_id, 'unknown') AS sdr_id, COALESCE(sr_id, 'unknown') AS sr_id FROM closed_deals)
