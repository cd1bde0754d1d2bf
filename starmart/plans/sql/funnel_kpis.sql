-- uses: fact_lead_conversion
SELECT CAST(COUNT(*) AS BIGINT) AS mql_count, CAST(SUM(is_converted) AS BIGINT) AS converted_count,
  CAST(ROUND(CAST(CAST(100 AS DOUBLE) * SUM(is_converted) / NULLIF(COUNT(*), 0) AS DECIMAL(38,9)), 2) AS DOUBLE) AS conversion_rate,
  CAST(ROUND(CAST(AVG(conversion_delay_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_conversion_delay
FROM fact_lead_conversion
