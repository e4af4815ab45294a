WITH r AS (
  SELECT p.id, p.name, p.brand, sum(f.revenue) AS rev, CAST(sum(f.quantity) AS BIGINT) AS qty,
         sum(CASE WHEN lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.profit END) AS prof
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.id GROUP BY p.id, p.name, p.brand
),
b AS (
  SELECT brand, sum(rev) AS revenue, sum(prof) AS profit, CAST(sum(qty) AS BIGINT) AS quantity,
         count(DISTINCT name) AS nr_produse, round_even(sum(prof) / nullif(sum(rev), 0) * 100, 2) AS profit_margin
  FROM r WHERE brand IS DISTINCT FROM 'Necunoscut' GROUP BY brand
),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS rank FROM b)
SELECT * FROM k WHERE rank <= 15
