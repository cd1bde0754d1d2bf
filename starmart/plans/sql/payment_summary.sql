WITH p AS (
  SELECT order_id, payment_sequential, COALESCE(NORM(payment_type), 'unknown') AS payment_type,
         payment_installments, payment_value
  FROM order_payments WHERE order_id IS NOT NULL
),
main AS (
  SELECT order_id, payment_type AS main_payment_type FROM (
    SELECT order_id, payment_type, ROW_NUMBER() OVER (
      PARTITION BY order_id
      ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC NULLS LAST, payment_type ASC) AS rn
    FROM p
  ) WHERE rn = 1
),
agg AS (
  SELECT order_id,
    CAST(COALESCE(SUM(CAST(payment_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS payment_value_total,
    CAST(MAX(payment_installments) AS INTEGER) AS payment_installments_max,
    CAST(COUNT(DISTINCT payment_type) AS BIGINT) AS payment_method_count,
    CAST(COUNT(payment_sequential) AS BIGINT) AS payment_records_count
  FROM p GROUP BY order_id
)
SELECT agg.order_id, payment_value_total, payment_installments_max, payment_method_count,
  payment_records_count, main_payment_type,
  CASE WHEN payment_method_count > 1 THEN 'mixed' ELSE main_payment_type END AS payment_type_group
FROM agg JOIN main ON agg.order_id = main.order_id
