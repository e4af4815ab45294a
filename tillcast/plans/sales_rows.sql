SELECT
  f.source_order_id AS order_id, d.date, d.year, d.month, r.region, p.category, f.quantity, f.revenue,
  CASE WHEN lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.profit END AS profit,
  CASE WHEN f.profit > 0 AND NOT lower(CAST(f.profit AS VARCHAR)) LIKE '%nan' THEN 'Profitabil' ELSE 'Neprofitabil' END AS profit_status
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.id
JOIN dim_region r ON f.region_id = r.id
JOIN dim_product p ON f.product_id = p.id
