-- uses: fact_order_performance, dim_product, fact_lead_conversion
SELECT 'orders_without_payment' AS check_name,
  CAST((SELECT COUNT(DISTINCT order_id) FROM fact_order_performance WHERE payment_value_total IS NULL) AS BIGINT) AS value
UNION ALL SELECT 'orders_without_review',
  CAST((SELECT COUNT(DISTINCT order_id) FROM fact_order_performance WHERE review_count IS NULL) AS BIGINT)
UNION ALL SELECT 'products_without_category',
  CAST((SELECT COUNT(*) FROM dim_product WHERE category_key IS NULL) AS BIGINT)
UNION ALL SELECT 'converted_leads_without_seller_key',
  CAST((SELECT COUNT(*) FROM fact_lead_conversion WHERE is_converted = 1 AND seller_key IS NULL) AS BIGINT)
