-- uses: vw_sales_monthly
SELECT * FROM vw_sales_monthly WHERE year_month IS NOT NULL ORDER BY year, month
