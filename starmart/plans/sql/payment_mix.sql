-- uses: fact_order_performance, dim_payment_type
SELECT COALESCE(p.payment_type, 'unknown') AS payment_type, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders_count
FROM fact_order_performance f LEFT JOIN dim_payment_type p ON f.payment_type_key = p.payment_type_key
GROUP BY 1 ORDER BY orders_count DESC, payment_type
