WITH r AS (
  SELECT p.id, p.name, p.category, p.brand, sum(f.revenue) AS rev,
         sum(CASE WHEN lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.profit END) AS prof
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.id GROUP BY p.id, p.name, p.category, p.brand
),
t AS (
  SELECT count(DISTINCT name) AS np, count(DISTINCT brand) AS nb, count(DISTINCT category) AS nc,
         coalesce(sum(rev), 0) AS tr, coalesce(sum(prof), 0) AS tp, avg(prof / nullif(rev, 0) * 100) AS m
  FROM r
)
SELECT np AS total_products, nb AS total_brands, nc AS total_categories, tr AS total_revenue, tp AS total_profit,
       CASE WHEN tr > 0 THEN coalesce(m, 0) ELSE 0 END AS avg_profit_margin
FROM t
