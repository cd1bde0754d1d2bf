WITH cost AS (
  SELECT order_id, ROUND(SUM(CAST(COALESCE(price, 0) + COALESCE(freight_value, 0) AS DECIMAL(28,6))), 2) AS v
  FROM order_items WHERE order_id IS NOT NULL GROUP BY 1
), paid AS (
  SELECT order_id, ROUND(SUM(CAST(COALESCE(payment_value, 0) AS DECIMAL(28,6))), 2) AS v
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, CAST(cost.v AS DOUBLE) AS order_value, CAST(paid.v AS DOUBLE) AS paid_value,
  CAST(COALESCE(paid.v, 0) - COALESCE(cost.v, 0) AS DOUBLE) AS difference,
  CASE WHEN cost.v IS NULL THEN 'no_items' WHEN paid.v IS NULL THEN 'unpaid'
       WHEN paid.v < cost.v THEN 'underpaid' WHEN paid.v > cost.v THEN 'overpaid' ELSE 'matched' END AS status
FROM cost FULL JOIN paid USING (order_id)
