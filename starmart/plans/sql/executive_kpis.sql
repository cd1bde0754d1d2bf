-- uses: fact_order_performance, dim_customer, dim_seller
SELECT
  CAST(ROUND(SUM(CAST(f.item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_revenue,
  CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders_count,
  CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS customers_count,
  CAST(COUNT(DISTINCT s.seller_id) AS BIGINT) AS sellers_count,
  CAST(ROUND(CAST(AVG(f.review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score,
  CAST(ROUND(CAST(100 * AVG(f.is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_delivery_rate_pct
FROM fact_order_performance f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
