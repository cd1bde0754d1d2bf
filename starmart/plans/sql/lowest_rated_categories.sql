-- uses: category_rows
SELECT category, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(CAST(AVG(review_score_avg) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_review_score
FROM category_rows WHERE review_score_avg IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 20 ORDER BY avg_review_score, category LIMIT 15
