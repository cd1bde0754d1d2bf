-- uses: fact_order_performance, dim_seller
SELECT s.seller_id,
  CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders_count,
  COALESCE(CAST(ROUND(SUM(CAST(f.item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE), 0) AS revenue,
  CAST(ROUND(CAST(AVG(f.review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score,
  CAST(ROUND(CAST(100 * AVG(f.is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_delivery_rate_pct
FROM dim_seller s LEFT JOIN fact_order_performance f ON f.seller_key = s.seller_key
WHERE s.seller_id IN (SELECT seller_id FROM sellers)
GROUP BY s.seller_id
