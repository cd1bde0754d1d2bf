WITH words AS (
  SELECT review_score, unnest(list_distinct(regexp_extract_all(
    strip_accents(lower(concat_ws(chr(10), review_comment_title, review_comment_message))), '\p{L}+'))) AS word
  FROM order_reviews WHERE review_score IS NOT NULL
)
SELECT word, count(*) AS reviews_count, avg(review_score) AS avg_review_score FROM words GROUP BY word
