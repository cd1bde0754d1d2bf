-- uses: state_rows
SELECT customer_state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(CAST(AVG(delivery_delay_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_delivery_days
FROM state_rows WHERE delivery_delay_days IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 20 ORDER BY avg_delivery_days DESC, customer_state
