SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY customer_id NULLS LAST) AS BIGINT) AS customer_key,
  customer_id, customer_unique_id,
  CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix,
  customer_city, customer_state
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST,
             customer_city NULLS LAST, customer_state NULLS LAST) AS rn
  FROM shop_customers
) WHERE rn = 1
