-- uses: dim_date, dim_customer, dim_seller, dim_product_category, dim_product, dim_payment_type, dim_order_status, dim_lead_origin, dim_business_segment, dim_lead_type, dim_lead_profile, dim_sales_team
SELECT 'dimension_rows' AS area, check_name, CAST(value AS BIGINT) AS value FROM (
  SELECT 'dim_date' AS check_name, (SELECT COUNT(*) FROM dim_date) AS value
  UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM dim_customer)
  UNION ALL SELECT 'dim_seller', (SELECT COUNT(*) FROM dim_seller)
  UNION ALL SELECT 'dim_product_category', (SELECT COUNT(*) FROM dim_product_category)
  UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM dim_product)
  UNION ALL SELECT 'dim_payment_type', (SELECT COUNT(*) FROM dim_payment_type)
  UNION ALL SELECT 'dim_order_status', (SELECT COUNT(*) FROM dim_order_status)
  UNION ALL SELECT 'dim_lead_origin', (SELECT COUNT(*) FROM dim_lead_origin)
  UNION ALL SELECT 'dim_business_segment', (SELECT COUNT(*) FROM dim_business_segment)
  UNION ALL SELECT 'dim_lead_type', (SELECT COUNT(*) FROM dim_lead_type)
  UNION ALL SELECT 'dim_lead_profile', (SELECT COUNT(*) FROM dim_lead_profile)
  UNION ALL SELECT 'dim_sales_team', (SELECT COUNT(*) FROM dim_sales_team)
)
