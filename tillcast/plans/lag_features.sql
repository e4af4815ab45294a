WITH s AS ({series_rows})
SELECT region, category, date, daily_revenue,
  lag(daily_revenue, 7) OVER w AS daily_revenue_lag_7,
  lag(daily_revenue, 14) OVER w AS daily_revenue_lag_14,
  lag(daily_revenue, 30) OVER w AS daily_revenue_lag_30,
  lag(daily_revenue, 60) OVER w AS daily_revenue_lag_60,
  lag(daily_revenue, 90) OVER w AS daily_revenue_lag_90
FROM s WINDOW w AS (PARTITION BY region, category ORDER BY date)
