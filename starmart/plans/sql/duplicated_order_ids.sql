SELECT 'duplicates' AS area, 'duplicated_order_ids' AS check_name, CAST((SELECT COUNT(*) - COUNT(DISTINCT ROW(order_id)) FROM shop_orders) AS BIGINT) AS value
