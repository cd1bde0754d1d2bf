-- uses: state_rows
SELECT customer_state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count
FROM state_rows GROUP BY 1 ORDER BY orders_count DESC, customer_state
