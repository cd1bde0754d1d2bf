-- uses: category_rows
SELECT category,
  printf('%04d-%02d', purchase_date_key // 10000, (purchase_date_key // 100) % 100) AS year_month,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(SUM(CAST(item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue
FROM category_rows GROUP BY 1, 2
