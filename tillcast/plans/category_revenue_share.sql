WITH r AS (
  SELECT p.category, sum(f.revenue) AS rev FROM fact_sales f JOIN dim_product p ON f.product_id = p.id
  GROUP BY p.id, p.category
),
c AS (SELECT category, sum(rev) AS revenue FROM r GROUP BY category)
SELECT category, revenue, revenue / nullif(sum(revenue) OVER (), 0) * 100 AS share_pct FROM c
