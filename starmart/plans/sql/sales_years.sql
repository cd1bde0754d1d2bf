-- uses: fact_order_performance
SELECT DISTINCT CAST(purchase_date_key // 10000 AS INTEGER) AS year
FROM fact_order_performance WHERE purchase_date_key IS NOT NULL ORDER BY year
