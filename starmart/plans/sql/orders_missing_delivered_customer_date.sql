SELECT 'missing' AS area, 'orders_missing_delivered_customer_date' AS check_name, CAST((SELECT COUNT(*) FROM shop_orders WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS value
