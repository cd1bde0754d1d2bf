-- uses: dim_customer, dim_order_status, dim_product, dim_seller, dim_payment_type, payment_summary, review_summary
WITH o AS (
  SELECT o.*, c.customer_key, s.order_status_key
  FROM shop_orders o
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_order_status s ON NORM(o.order_status) IS NOT DISTINCT FROM s.order_status
  WHERE o.order_id IS NOT NULL
),
order_copies AS (SELECT order_id, COUNT(*) AS n FROM o GROUP BY order_id),
i AS (
  SELECT i.*, COALESCE(i.price, 0) + COALESCE(i.freight_value, 0) AS item_total_value,
         p.product_key, p.category_key, s.seller_key
  FROM order_items i
  LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
  WHERE i.order_id IS NOT NULL
),
item_sums AS (
  SELECT order_id, SUM(CAST(item_total_value AS DECIMAL(28,6))) AS total FROM i GROUP BY order_id
),
j AS (
  SELECT
    i.order_id, i.order_item_id, o.customer_key, i.seller_key, i.product_key, i.category_key,
    pt.payment_type_key, o.order_status_key,
    o.order_purchase_timestamp AS purchase, o.order_approved_at AS approved,
    o.order_delivered_carrier_date AS carrier, o.order_delivered_customer_date AS delivered,
    o.order_estimated_delivery_date AS estimated, i.shipping_limit_date AS shipping_limit,
    i.price, i.freight_value, i.item_total_value,
    ps.payment_value_total, CAST(item_sums.total * order_copies.n AS DOUBLE) AS order_total,
    ps.payment_installments_max, ps.payment_method_count,
    rs.review_score_avg, rs.review_score_min, rs.review_score_max, rs.review_count
  FROM i
  JOIN o ON i.order_id = o.order_id
  JOIN order_copies ON i.order_id = order_copies.order_id
  JOIN item_sums ON i.order_id = item_sums.order_id
  LEFT JOIN payment_summary ps ON i.order_id = ps.order_id
  LEFT JOIN review_summary rs ON i.order_id = rs.order_id
  LEFT JOIN dim_payment_type pt ON ps.payment_type_group = pt.payment_type
),
f AS (
  SELECT
    order_id, CAST(order_item_id AS INTEGER) AS order_item_id,
    customer_key, seller_key, product_key, category_key, payment_type_key, order_status_key,
    CAST(year(purchase) * 10000 + month(purchase) * 100 + day(purchase) AS INTEGER) AS purchase_date_key,
    CAST(year(approved) * 10000 + month(approved) * 100 + day(approved) AS INTEGER) AS approved_date_key,
    CAST(year(carrier) * 10000 + month(carrier) * 100 + day(carrier) AS INTEGER) AS delivered_carrier_date_key,
    CAST(year(delivered) * 10000 + month(delivered) * 100 + day(delivered) AS INTEGER) AS delivered_customer_date_key,
    CAST(year(estimated) * 10000 + month(estimated) * 100 + day(estimated) AS INTEGER) AS estimated_delivery_date_key,
    CAST(year(shipping_limit) * 10000 + month(shipping_limit) * 100 + day(shipping_limit) AS INTEGER) AS shipping_limit_date_key,
    CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
    CAST(item_total_value AS DOUBLE) AS item_total_value,
    payment_value_total,
    CASE WHEN payment_value_total IS NOT NULL AND order_total > 0
         THEN payment_value_total * item_total_value / order_total END AS allocated_payment_value,
    payment_installments_max, payment_method_count,
    review_score_avg, review_score_min, review_score_max, review_count,
    CAST(date_diff('microsecond', purchase, delivered) AS DOUBLE) / CAST(86400000000 AS DOUBLE) AS delivery_delay_days,
    CAST(date_diff('microsecond', estimated, delivered) AS DOUBLE) / CAST(86400000000 AS DOUBLE) AS delivery_difference_days,
    CAST(date_diff('microsecond', purchase, approved) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS approval_delay_hours
  FROM j
)
SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY
    purchase_date_key NULLS LAST, order_id NULLS LAST, order_item_id NULLS LAST,
    customer_key NULLS LAST, seller_key NULLS LAST,
    product_key NULLS LAST, category_key NULLS LAST, payment_type_key NULLS LAST,
    order_status_key NULLS LAST, approved_date_key NULLS LAST,
    delivered_carrier_date_key NULLS LAST, delivered_customer_date_key NULLS LAST,
    estimated_delivery_date_key NULLS LAST, shipping_limit_date_key NULLS LAST, price NULLS LAST,
    freight_value NULLS LAST, item_total_value NULLS LAST, payment_value_total NULLS LAST,
    allocated_payment_value NULLS LAST, payment_installments_max NULLS LAST,
    payment_method_count NULLS LAST, review_score_avg NULLS LAST, review_score_min NULLS LAST,
    review_score_max NULLS LAST, review_count NULLS LAST, delivery_delay_days NULLS LAST,
    delivery_difference_days NULLS LAST, approval_delay_hours NULLS LAST) AS BIGINT) AS order_item_key,
  order_id, order_item_id, customer_key, seller_key, product_key, category_key, payment_type_key,
  order_status_key, purchase_date_key, approved_date_key, delivered_carrier_date_key,
  delivered_customer_date_key, estimated_delivery_date_key, shipping_limit_date_key,
  price, freight_value, item_total_value, payment_value_total, allocated_payment_value,
  payment_installments_max, payment_method_count, review_score_avg, review_score_min,
  review_score_max, review_count, delivery_delay_days, delivery_difference_days,
  CAST(CASE WHEN delivery_difference_days IS NULL THEN NULL
            WHEN delivery_difference_days > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late_delivery,
  approval_delay_hours
FROM f
