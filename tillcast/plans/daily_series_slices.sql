WITH s AS ({series_rows})
SELECT 'all' AS level, NULL::VARCHAR AS region, NULL::VARCHAR AS category, date, sum(daily_revenue) AS daily_revenue,
       CAST(sum(daily_quantity) AS BIGINT) AS daily_quantity, CAST(sum(nr_orders) AS BIGINT) AS nr_orders
FROM s GROUP BY date
UNION ALL
SELECT 'region', region, NULL, date, sum(daily_revenue), CAST(sum(daily_quantity) AS BIGINT), CAST(sum(nr_orders) AS BIGINT)
FROM s GROUP BY region, date
UNION ALL
SELECT 'category', NULL, category, date, sum(daily_revenue), CAST(sum(daily_quantity) AS BIGINT), CAST(sum(nr_orders) AS BIGINT)
FROM s GROUP BY category, date
UNION ALL
SELECT 'region_category', region, category, date, daily_revenue, daily_quantity, nr_orders FROM s
