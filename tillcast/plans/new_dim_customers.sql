WITH c AS ({clean_lines}),
ranked AS (
  SELECT customer_name, email, city, country, segment,
         row_number() OVER (PARTITION BY customer_name ORDER BY src_file, line_no) AS rn
  FROM c WHERE reason IS NULL OR reason = 'missing_order_id'
)
SELECT customer_name AS name, email, city, country, segment FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.name IS NOT DISTINCT FROM r.customer_name)
