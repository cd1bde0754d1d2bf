-- uses: fact_order_performance
SELECT CASE WHEN is_late_delivery = 1 THEN 'late' ELSE 'on_time' END AS delivery_status,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(CAST(AVG(review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score
FROM fact_order_performance WHERE is_late_delivery IS NOT NULL GROUP BY 1 ORDER BY 1
