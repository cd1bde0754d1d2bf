SELECT 'duplicates' AS area, 'duplicated_mql_ids' AS check_name, CAST((SELECT COUNT(*) - COUNT(DISTINCT ROW(mql_id)) FROM marketing_leads) AS BIGINT) AS value
