SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_status NULLS LAST) AS BIGINT) AS order_status_key, order_status
FROM (SELECT DISTINCT NORM(order_status) AS order_status FROM shop_orders)
