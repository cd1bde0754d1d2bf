-- uses: fact_order_performance, fact_lead_conversion
SELECT 'fact_rows' AS area, check_name, CAST(value AS BIGINT) AS value FROM (
  SELECT 'fact_order_performance' AS check_name, (SELECT COUNT(*) FROM fact_order_performance) AS value
  UNION ALL SELECT 'fact_lead_conversion', (SELECT COUNT(*) FROM fact_lead_conversion)
)
