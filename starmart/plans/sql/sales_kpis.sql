-- uses: fact_order_performance
SELECT
  CAST(ROUND(SUM(CAST(item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(COUNT(DISTINCT seller_key) AS BIGINT) AS sellers_count,
  CAST(ROUND(CAST(AVG(payment_value_total) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_payment
FROM fact_order_performance
