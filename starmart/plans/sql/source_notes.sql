SELECT 'source_notes' AS area, 'product_category_name_translation' AS check_name,
  CASE WHEN (SELECT COUNT(*) FROM category_translations) > 0 THEN 'available'
       ELSE 'missing_optional_using_original_category_names' END AS value
