WITH people AS (
  SELECT customer_id, min(customer_unique_id) AS person FROM shop_customers GROUP BY customer_id
), bought AS (
  SELECT person, order_id, min(order_purchase_timestamp) AS since
  FROM shop_orders JOIN people USING (customer_id) GROUP BY person, order_id
), firsts AS (
  SELECT person, list_sort(list(since)) AS times FROM bought GROUP BY person
), weeks AS (
  SELECT (epoch_us(coalesce(times[2], (SELECT max(order_purchase_timestamp) FROM shop_orders))) - epoch_us(times[1]))
    // 604800000000 AS week, len(times) > 1 AS returned
  FROM firsts
), per_week AS (
  SELECT w AS week, (SELECT count(*) FROM weeks WHERE week >= w) AS at_risk,
    (SELECT count(*) FROM weeks WHERE week = w AND returned) AS returned
  FROM (SELECT unnest(range(0, (SELECT max(week) + 1 FROM weeks))) AS w)
)
SELECT week::int AS week, at_risk AS at_risk_count, returned AS returned_count,
  100 * (1 - (SELECT product(1 - e.returned / e.at_risk) FROM per_week e WHERE e.week <= p.week)) AS returned_share_pct
FROM per_week p
