-- uses: fact_order_performance
SELECT review_score_avg, CAST(COUNT(*) AS BIGINT) AS item_count
FROM fact_order_performance WHERE review_score_avg IS NOT NULL GROUP BY 1 ORDER BY 1
