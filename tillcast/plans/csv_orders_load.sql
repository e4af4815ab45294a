WITH c AS ({clean_lines}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file, line_no) AS rn
  FROM c WHERE reason IS NULL
)
SELECT order_id AS source_order_id, order_date, product_name, customer_name, city, country, quantity, unit_price,
       revenue, discount, profit, 'CSV Local: ' || regexp_extract(src_file, '([^/]*)$', 1) AS source
FROM ranked
WHERE rn = 1 AND order_id NOT IN (SELECT source_order_id FROM fact_sales)
