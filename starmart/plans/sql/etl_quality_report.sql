-- uses: raw_rows, dimension_rows, fact_rows, orders_without_items, orders_without_payments, orders_without_reviews, items_without_order, deals_without_mql, closed_deal_sellers_not_in_marketplace_sellers, duplicated_order_ids, duplicated_customer_ids, duplicated_seller_ids, duplicated_mql_ids, orders_missing_delivered_customer_date, products_missing_category, reviews_missing_score, closed_deals_missing_declared_revenue, source_notes
WITH counts AS (
  SELECT * FROM raw_rows UNION ALL SELECT * FROM dimension_rows UNION ALL SELECT * FROM fact_rows
  UNION ALL SELECT * FROM orders_without_items UNION ALL SELECT * FROM orders_without_payments
  UNION ALL SELECT * FROM orders_without_reviews UNION ALL SELECT * FROM items_without_order
  UNION ALL SELECT * FROM deals_without_mql
  UNION ALL SELECT * FROM closed_deal_sellers_not_in_marketplace_sellers
  UNION ALL SELECT * FROM duplicated_order_ids UNION ALL SELECT * FROM duplicated_customer_ids
  UNION ALL SELECT * FROM duplicated_seller_ids UNION ALL SELECT * FROM duplicated_mql_ids
  UNION ALL SELECT * FROM orders_missing_delivered_customer_date
  UNION ALL SELECT * FROM products_missing_category UNION ALL SELECT * FROM reviews_missing_score
  UNION ALL SELECT * FROM closed_deals_missing_declared_revenue
)
SELECT area, check_name, CAST(value AS VARCHAR) AS value, CAST(value AS DOUBLE) AS value_num FROM counts
UNION ALL
SELECT area, check_name, value, CAST(0 AS DOUBLE) AS value_num FROM source_notes
