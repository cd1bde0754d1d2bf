-- uses: fact_order_performance, dim_product_category
SELECT f.*, COALESCE(c.product_category_name_english, 'unknown') AS category
FROM fact_order_performance f LEFT JOIN dim_product_category c ON f.category_key = c.category_key
