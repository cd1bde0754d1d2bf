WITH RECURSIVE places AS (
  SELECT customer_state AS state, customer_city AS city, customer_zip_code_prefix AS zip FROM shop_customers
  UNION ALL SELECT seller_state, seller_city, seller_zip_code_prefix FROM sellers
), folded AS (
  SELECT *, trim(regexp_replace(strip_accents(lower(city)), '[^\p{L}\p{N}]+', ' ', 'g')) AS name FROM places
), names AS (
  SELECT DISTINCT state, name FROM folded
), links AS (
  SELECT DISTINCT a.state, a.name AS name, b.name AS other
  FROM folded a JOIN folded b ON a.state IS NOT DISTINCT FROM b.state AND a.zip = b.zip AND a.name <> b.name
  WHERE least(length(a.name), length(b.name)) >= 5 AND levenshtein(a.name, b.name) = 1
), reached(state, name, other) AS (
  SELECT state, name, name FROM names
  UNION
  SELECT r.state, r.name, l.other FROM reached r JOIN links l ON r.state IS NOT DISTINCT FROM l.state AND r.other = l.name
), cities AS (
  SELECT state, name, min(other) AS city_id FROM reached GROUP BY state, name
), spelt AS (
  SELECT f.state, f.city, c.city_id, count(*) AS rows_count
  FROM folded f JOIN cities c ON f.state IS NOT DISTINCT FROM c.state AND f.name = c.name
  GROUP BY f.state, f.city, c.city_id
)
SELECT state, city, first_value(city) OVER (PARTITION BY state, city_id ORDER BY rows_count DESC, city) AS city_name, rows_count
FROM spelt
