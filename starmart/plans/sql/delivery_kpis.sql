-- uses: fact_order_performance
SELECT CAST(ROUND(CAST(AVG(review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score,
  CAST(ROUND(CAST(AVG(delivery_delay_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_delivery_days,
  CAST(ROUND(CAST(100 * AVG(is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_rate,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count
FROM fact_order_performance WHERE is_late_delivery IS NOT NULL
