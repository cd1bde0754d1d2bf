SELECT
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
  d AS full_date,
  CAST(day(d) AS INTEGER) AS day,
  CAST(month(d) AS INTEGER) AS month,
  monthname(d) AS month_name,
  CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(year(d) AS INTEGER) AS year,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (
  SELECT DISTINCT CAST(t AS DATE) AS d FROM (
    SELECT order_purchase_timestamp AS t FROM shop_orders
    UNION ALL SELECT order_approved_at FROM shop_orders
    UNION ALL SELECT order_delivered_carrier_date FROM shop_orders
    UNION ALL SELECT order_delivered_customer_date FROM shop_orders
    UNION ALL SELECT order_estimated_delivery_date FROM shop_orders
    UNION ALL SELECT shipping_limit_date FROM order_items
    UNION ALL SELECT review_creation_date FROM order_reviews
    UNION ALL SELECT review_answer_timestamp FROM order_reviews
    UNION ALL SELECT first_contact_date FROM marketing_leads
    UNION ALL SELECT won_date FROM closed_deals
  ) WHERE t IS NOT NULL
)
