-- uses: fact_order_performance
WITH m AS (
  SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year,
         CAST((purchase_date_key // 100) % 100 AS INTEGER) AS month,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
         CAST(ROUND(SUM(CAST(item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
         CAST(ROUND(CAST(AVG(review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score,
         CAST(ROUND(CAST(AVG(delivery_delay_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_delivery_days,
         CAST(ROUND(CAST(100 * AVG(is_late_delivery) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_delivery_rate_pct
  FROM fact_order_performance GROUP BY 1, 2
)
SELECT year, month,
  CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN printf('%04d-%02d', year, month) END AS year_month,
  orders_count, revenue, avg_review_score, avg_delivery_days, late_delivery_rate_pct
FROM m ORDER BY year NULLS LAST, month NULLS LAST
