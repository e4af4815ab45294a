WITH s AS ({series_rows})
SELECT region, category, date,
  CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(daily_revenue) OVER w7 END AS daily_revenue_std_7,
  CASE WHEN count(*) OVER w30 = 30 THEN stddev_samp(daily_revenue) OVER w30 END AS daily_revenue_std_30
FROM s WINDOW
  w7 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w30 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
