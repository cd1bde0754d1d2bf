SELECT 'relationships' AS area, 'orders_without_items' AS check_name, CAST((SELECT COUNT(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id IS NOT DISTINCT FROM o.order_id)) AS BIGINT) AS value
