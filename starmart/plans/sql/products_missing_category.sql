SELECT 'missing' AS area, 'products_missing_category' AS check_name, CAST((SELECT COUNT(*) FROM products WHERE product_category_name IS NULL) AS BIGINT) AS value
