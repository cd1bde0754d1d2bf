-- uses: dim_customer
WITH persons AS (
  SELECT c.customer_unique_id, MIN(o.order_purchase_timestamp) AS first_purchase, COUNT(DISTINCT o.order_id) AS n
  FROM shop_orders o JOIN dim_customer c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
  GROUP BY 1
)
SELECT strftime(first_purchase, '%Y-%m') AS year_month,
  CAST(COUNT(*) AS BIGINT) AS customers_count,
  CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_customers_count,
  CAST(ROUND(CAST(CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE n > 1) / COUNT(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS repeat_rate_pct
FROM persons GROUP BY 1
