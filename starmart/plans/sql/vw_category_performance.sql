-- uses: category_rows
SELECT category,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(SUM(CAST(item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
  CAST(ROUND(CAST(AVG(review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score,
  CAST(ROUND(CAST(100 * AVG(is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_delivery_rate_pct
FROM category_rows GROUP BY category ORDER BY revenue DESC, category
