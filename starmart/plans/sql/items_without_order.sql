SELECT 'relationships' AS area, 'items_without_order' AS check_name, CAST((SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)) AS BIGINT) AS value
