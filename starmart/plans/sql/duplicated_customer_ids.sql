SELECT 'duplicates' AS area, 'duplicated_customer_ids' AS check_name, CAST((SELECT COUNT(*) - COUNT(DISTINCT ROW(customer_id)) FROM shop_customers) AS BIGINT) AS value
