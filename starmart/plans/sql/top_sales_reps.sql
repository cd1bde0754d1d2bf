-- uses: fact_lead_conversion, dim_sales_team
SELECT COALESCE(t.sr_id, 'unknown') AS sr_id, CAST(SUM(f.is_converted) AS BIGINT) AS converted_count
FROM fact_lead_conversion f LEFT JOIN dim_sales_team t ON f.sales_team_key = t.sales_team_key
GROUP BY 1 ORDER BY converted_count DESC, sr_id LIMIT 15
