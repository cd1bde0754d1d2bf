-- uses: fact_order_performance, dim_customer
SELECT f.*, COALESCE(c.customer_state, 'unknown') AS customer_state
FROM fact_order_performance f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
