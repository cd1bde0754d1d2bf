-- uses: fact_lead_conversion
SELECT printf('%04d-%02d', first_contact_date_key // 10000, (first_contact_date_key // 100) % 100) AS year_month,
  CAST(COUNT(*) AS BIGINT) AS mql_count,
  CAST(SUM(is_converted) AS BIGINT) AS converted_count,
  CAST(ROUND(CAST(CAST(100 AS DOUBLE) * SUM(is_converted) / COUNT(*) AS DECIMAL(38,9)), 2) AS DOUBLE) AS conversion_rate_pct
FROM fact_lead_conversion WHERE first_contact_date_key IS NOT NULL
GROUP BY 1 ORDER BY 1
