SELECT 'missing' AS area, 'reviews_missing_score' AS check_name, CAST((SELECT COUNT(*) FROM order_reviews WHERE review_score IS NULL) AS BIGINT) AS value
