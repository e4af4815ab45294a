WITH c AS ({clean_lines}),
lines AS (
  SELECT DISTINCT order_id, src_file, line_no, revenue, quantity FROM c WHERE reason IS NULL
),
marked AS (
  SELECT *,
    first_value(src_file) OVER w AS first_file,
    first_value(revenue) OVER w AS first_revenue,
    first_value(quantity) OVER w AS first_quantity
  FROM lines WINDOW w AS (PARTITION BY order_id ORDER BY src_file, line_no)
),
orders AS (
  SELECT order_id, count(*) AS lines, sum(revenue) AS order_revenue, CAST(sum(quantity) AS BIGINT) AS order_quantity,
    any_value(first_revenue) AS first_revenue, any_value(first_quantity) AS first_quantity
  FROM marked WHERE src_file = first_file GROUP BY order_id
)
SELECT order_id, lines, order_revenue, order_quantity,
  CASE WHEN f.id IS NULL THEN first_revenue ELSE f.revenue END AS kept_revenue,
  CAST(CASE WHEN f.id IS NULL THEN first_quantity ELSE f.quantity END AS BIGINT) AS kept_quantity,
  f.id IS NOT NULL AS already_stored
FROM orders LEFT JOIN fact_sales f ON f.source_order_id = order_id
