SELECT order_id,
  CAST(AVG(review_score) AS DOUBLE) AS review_score_avg,
  CAST(MIN(review_score) AS INTEGER) AS review_score_min,
  CAST(MAX(review_score) AS INTEGER) AS review_score_max,
  CAST(COUNT(review_id) AS BIGINT) AS review_count
FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
