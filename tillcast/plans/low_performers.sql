WITH r AS (
  SELECT p.id AS product_id, p.name, sum(f.revenue) AS rev,
         sum(CASE WHEN lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.profit END) AS prof
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.id GROUP BY p.id, p.name
),
k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY prof ASC, name ASC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM r WHERE prof < 0
)
SELECT product_id, name, rev AS total_revenue, prof AS total_profit, prof / nullif(rev, 0) * 100 AS profit_margin, rank
FROM k WHERE rank <= 10
