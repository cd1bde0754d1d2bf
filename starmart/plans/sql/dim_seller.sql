WITH market AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY seller_id
      ORDER BY seller_zip_code_prefix NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST) AS rn
    FROM sellers
  ) WHERE rn = 1
),
deal_only AS (
  SELECT DISTINCT d.seller_id, CAST(NULL AS INTEGER) AS seller_zip_code_prefix,
         CAST(NULL AS VARCHAR) AS seller_city, CAST(NULL AS VARCHAR) AS seller_state
  FROM closed_deals d
  WHERE d.seller_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM market m WHERE m.seller_id = d.seller_id)
),
members AS (SELECT * FROM market UNION ALL SELECT * FROM deal_only)
SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY seller_id NULLS LAST) AS BIGINT) AS seller_key,
  seller_id, CAST(seller_zip_code_prefix AS INTEGER) AS seller_zip_code_prefix, seller_city, seller_state
FROM members
