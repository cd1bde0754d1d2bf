SELECT 'duplicates' AS area, 'duplicated_seller_ids' AS check_name, CAST((SELECT COUNT(*) - COUNT(DISTINCT ROW(seller_id)) FROM sellers) AS BIGINT) AS value
