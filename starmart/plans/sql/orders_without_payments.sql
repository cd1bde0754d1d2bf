SELECT 'relationships' AS area, 'orders_without_payments' AS check_name, CAST((SELECT COUNT(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id IS NOT DISTINCT FROM o.order_id)) AS BIGINT) AS value
