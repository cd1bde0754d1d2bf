-- uses: fact_lead_conversion, dim_business_segment
SELECT COALESCE(b.business_segment, 'unknown') AS business_segment,
  CAST(COUNT(*) AS BIGINT) AS mql_count,
  CAST(SUM(f.is_converted) AS BIGINT) AS converted_count,
  CAST(ROUND(CAST(CAST(100 AS DOUBLE) * SUM(f.is_converted) / COUNT(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS conversion_rate_pct,
  CAST(ROUND(CAST(AVG(f.declared_monthly_revenue) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_declared_monthly_revenue
FROM fact_lead_conversion f LEFT JOIN dim_business_segment b ON f.business_segment_key = b.business_segment_key
GROUP BY 1 HAVING COUNT(*) >= 5 ORDER BY conversion_rate_pct DESC, business_segment LIMIT 15
