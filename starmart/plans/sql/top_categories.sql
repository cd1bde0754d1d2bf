-- uses: category_rows
SELECT category, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(SUM(CAST(item_total_value AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue
FROM category_rows GROUP BY category ORDER BY revenue DESC, category LIMIT 15
