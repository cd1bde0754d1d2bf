SELECT CAST(ROW_NUMBER() OVER (ORDER BY payment_type NULLS LAST) AS BIGINT) AS payment_type_key, payment_type
FROM (
  SELECT NORM(payment_type) AS payment_type FROM order_payments
  UNION SELECT 'mixed' UNION SELECT 'unknown'
)
