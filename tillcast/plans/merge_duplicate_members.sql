WITH stored AS (
  SELECT 'dim_product' AS table_name, id, name AS a, NULL AS b FROM dim_product
  UNION ALL SELECT 'dim_customer', id, name, NULL FROM dim_customer
  UNION ALL SELECT 'dim_region', id, city, country FROM dim_region
  UNION ALL SELECT 'dim_date', id, CAST(date AS VARCHAR), NULL FROM dim_date
),
keyed AS (
  SELECT table_name, id,
    trim(regexp_replace(lower(a), '[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS a,
    trim(regexp_replace(lower(b), '[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS b
  FROM stored
),
used AS (
  SELECT 'dim_product' AS table_name, product_id AS id FROM fact_sales
  UNION ALL SELECT 'dim_customer', customer_id FROM fact_sales
  UNION ALL SELECT 'dim_region', region_id FROM fact_sales
  UNION ALL SELECT 'dim_date', date_id FROM fact_sales
)
SELECT table_name, id, max(id) OVER (PARTITION BY table_name, a, b) AS kept_id, coalesce(facts, 0) AS facts
FROM keyed LEFT JOIN (SELECT table_name, id, count(*) AS facts FROM used GROUP BY ALL) USING (table_name, id)
