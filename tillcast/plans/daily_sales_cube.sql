SELECT min(d.id) AS date_key, d.date, r.region, p.category,
       sum(f.revenue) AS daily_revenue, CAST(sum(f.quantity) AS BIGINT) AS daily_quantity,
       count(DISTINCT f.source_order_id) AS nr_orders
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.id
JOIN dim_region r ON f.region_id = r.id
JOIN dim_product p ON f.product_id = p.id
GROUP BY d.date, r.region, p.category
