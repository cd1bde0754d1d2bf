SELECT 'raw_rows' AS area, check_name, CAST(value AS BIGINT) AS value FROM (
  SELECT 'orders' AS check_name, (SELECT COUNT(*) FROM shop_orders) AS value
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items)
  UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM order_payments)
  UNION ALL SELECT 'reviews', (SELECT COUNT(*) FROM order_reviews)
  UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM shop_customers)
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products)
  UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers)
  UNION ALL SELECT 'mql', (SELECT COUNT(*) FROM marketing_leads)
  UNION ALL SELECT 'closed_deals', (SELECT COUNT(*) FROM closed_deals)
  UNION ALL SELECT 'categories', (SELECT COUNT(*) FROM category_translations)
)
