-- uses: lead_rows
SELECT COALESCE(origin, 'unknown') AS origin,
  CAST(COUNT(*) AS BIGINT) AS mql_count,
  CAST(SUM(is_converted) AS BIGINT) AS converted_count,
  CAST(ROUND(CAST(CAST(100 AS DOUBLE) * SUM(is_converted) / COUNT(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS conversion_rate_pct,
  CAST(ROUND(CAST(AVG(conversion_delay_days) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_conversion_delay_days
FROM lead_rows GROUP BY 1 ORDER BY mql_count DESC, origin
