WITH c AS ({clean_lines}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file, line_no) AS rn
  FROM c WHERE reason IS NULL
)
SELECT order_id, src_file, line_no, order_date, product_name, customer_name, quantity, revenue, profit
FROM ranked WHERE rn = 1
