WITH c AS ({clean_lines}),
ranked AS (
  SELECT city, country, region,
         row_number() OVER (PARTITION BY city, country ORDER BY src_file, line_no) AS rn
  FROM c WHERE reason IS NULL OR reason = 'missing_order_id'
)
SELECT city, country, region FROM ranked r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM dim_region d WHERE d.city IS NOT DISTINCT FROM r.city AND d.country IS NOT DISTINCT FROM r.country)
