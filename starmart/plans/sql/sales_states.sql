-- uses: fact_order_performance, dim_customer
SELECT DISTINCT c.customer_state FROM fact_order_performance f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE c.customer_state IS NOT NULL ORDER BY 1
