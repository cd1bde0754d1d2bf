-- uses: fact_order_performance, dim_seller
SELECT COALESCE(s.seller_id, 'unknown') AS seller_id,
  CAST(ROUND(SUM(CAST(f.item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue
FROM fact_order_performance f LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY 1 ORDER BY revenue DESC, seller_id LIMIT 10
