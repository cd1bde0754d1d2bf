-- uses: fact_order_performance, fact_lead_conversion, dim_lead_origin
WITH won AS (
  SELECT l.seller_key, l.won_date_key, COALESCE(o.origin, 'unknown') AS origin
  FROM fact_lead_conversion l LEFT JOIN dim_lead_origin o ON l.origin_key = o.origin_key
  WHERE l.seller_key IS NOT NULL AND l.won_date_key IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY l.seller_key ORDER BY l.won_date_key, l.mql_id, l.origin_key) = 1
)
SELECT won.origin,
  CAST(COUNT(DISTINCT won.seller_key) AS BIGINT) AS acquired_sellers_count,
  CAST(COUNT(DISTINCT f.seller_key) AS BIGINT) AS selling_sellers_count,
  CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders_count,
  COALESCE(CAST(ROUND(SUM(CAST(f.item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE), 0) AS revenue
FROM won LEFT JOIN fact_order_performance f
  ON f.seller_key = won.seller_key AND f.purchase_date_key >= won.won_date_key
GROUP BY 1
