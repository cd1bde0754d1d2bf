WITH first_rows AS (
  SELECT order_id, min(ROW(order_purchase_timestamp, customer_id)) AS f FROM shop_orders GROUP BY order_id
), people AS (
  SELECT customer_id, customer_unique_id, customer_city, customer_state FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1
), bought AS (
  SELECT p.customer_unique_id, o.order_id, struct_extract(o.f, 1) AS since, p.customer_city, p.customer_state,
    lower(regexp_replace(p.customer_city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS city
  FROM first_rows o JOIN people p ON p.customer_id = struct_extract(o.f, 2)
), places AS (
  SELECT *, count(*) OVER (PARTITION BY customer_unique_id, since) AS n FROM bought
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id, since ORDER BY order_id DESC) = 1
), moves AS (
  SELECT *, lag(since) OVER w IS NULL OR lag(city) OVER w IS DISTINCT FROM city
    OR lag(customer_state) OVER w IS DISTINCT FROM customer_state AS moved
  FROM places WINDOW w AS (PARTITION BY customer_unique_id ORDER BY since)
), stays AS (
  SELECT *, sum(moved::int) OVER (PARTITION BY customer_unique_id ORDER BY since) AS stay FROM moves
), first_of_stay AS (
  SELECT customer_unique_id, stay, min(since) AS valid_from, arg_min(ROW(customer_city, customer_state), since) AS place,
    sum(n)::bigint AS orders_count
  FROM stays GROUP BY customer_unique_id, stay
)
SELECT customer_unique_id, struct_extract(place, 1) AS customer_city, struct_extract(place, 2) AS customer_state, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY stay) AS valid_to, orders_count
FROM first_of_stay
