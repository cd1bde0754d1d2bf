-- uses: dim_product_category
WITH p AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY product_id
      ORDER BY product_category_name NULLS LAST, product_name_lenght NULLS LAST,
               product_description_lenght NULLS LAST, product_photos_qty NULLS LAST,
               product_weight_g NULLS LAST, product_length_cm NULLS LAST,
               product_height_cm NULLS LAST, product_width_cm NULLS LAST) AS rn
    FROM products
  ) WHERE rn = 1
)
SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY p.product_id NULLS LAST) AS BIGINT) AS product_key,
  p.product_id,
  c.category_key,
  CAST(p.product_name_lenght AS DOUBLE) AS product_name_length,
  CAST(p.product_description_lenght AS DOUBLE) AS product_description_length,
  CAST(p.product_photos_qty AS DOUBLE) AS product_photos_qty,
  CAST(p.product_weight_g AS DOUBLE) AS product_weight_g,
  CAST(p.product_length_cm AS DOUBLE) AS product_length_cm,
  CAST(p.product_height_cm AS DOUBLE) AS product_height_cm,
  CAST(p.product_width_cm AS DOUBLE) AS product_width_cm
FROM p LEFT JOIN dim_product_category c
  ON NORM(p.product_category_name) IS NOT DISTINCT FROM c.product_category_name
