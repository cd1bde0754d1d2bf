-- uses: state_rows
SELECT customer_state, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(CAST(100 * AVG(is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_rate
FROM state_rows WHERE is_late_delivery IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 20 ORDER BY late_rate DESC, customer_state
