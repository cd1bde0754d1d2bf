WITH used AS (SELECT DISTINCT NORM(product_category_name) AS name FROM products),
tr AS (
  SELECT NORM(product_category_name) AS name, MIN(product_category_name_english) AS english
  FROM category_translations
  WHERE NORM(product_category_name) IS NOT NULL
  GROUP BY 1
)
SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY used.name NULLS LAST) AS BIGINT) AS category_key,
  used.name AS product_category_name,
  CASE WHEN used.name IS NULL THEN NULL ELSE COALESCE(tr.english, used.name) END AS product_category_name_english
FROM used LEFT JOIN tr ON used.name = tr.name
