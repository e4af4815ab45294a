WITH s AS ({series_rows})
SELECT region, category, date,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(daily_revenue) OVER w7 END AS daily_revenue_ma_7,
  CASE WHEN count(*) OVER w14 = 14 THEN avg(daily_revenue) OVER w14 END AS daily_revenue_ma_14,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(daily_revenue) OVER w30 END AS daily_revenue_ma_30,
  CASE WHEN count(*) OVER w60 = 60 THEN avg(daily_revenue) OVER w60 END AS daily_revenue_ma_60
FROM s WINDOW
  w7 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
  w14 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
  w30 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
  w60 AS (PARTITION BY region, category ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
