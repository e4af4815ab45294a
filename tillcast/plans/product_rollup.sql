SELECT p.id AS product_id, p.name, p.category, p.subcategory, p.brand,
       sum(f.revenue) AS total_revenue, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       sum(CASE WHEN lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.profit END) AS total_profit,
       count(DISTINCT f.id) AS nr_tranzactii
FROM fact_sales f JOIN dim_product p ON f.product_id = p.id
GROUP BY p.id, p.name, p.category, p.subcategory, p.brand
