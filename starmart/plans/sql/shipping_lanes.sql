-- uses: dim_customer, dim_seller
WITH lines AS (
  SELECT COALESCE(s.seller_state, 'unknown') AS seller_state, COALESCE(c.customer_state, 'unknown') AS customer_state,
    o.order_id, o.order_purchase_timestamp AS purchase, o.order_delivered_carrier_date AS carrier,
    o.order_delivered_customer_date AS delivered, i.shipping_limit_date AS shipping_limit,
    CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER) AS late
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
)
SELECT seller_state, customer_state,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
  CAST(ROUND(CAST(AVG(CAST(date_diff('microsecond', purchase, carrier) AS DOUBLE) / 86400000000) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_handover_days,
  CAST(ROUND(CAST(AVG(CAST(date_diff('microsecond', carrier, delivered) AS DOUBLE) / 86400000000) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_transit_days,
  CAST(ROUND(CAST(100 * AVG(late) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_delivery_rate_pct,
  CAST(ROUND(CAST(100 * AVG(CAST(carrier > shipping_limit AS INTEGER)) FILTER (WHERE late = 1) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_handover_share_pct
FROM lines WHERE late IS NOT NULL GROUP BY 1, 2
