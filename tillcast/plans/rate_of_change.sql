WITH s AS ({series_rows})
SELECT region, category, date,
  daily_revenue / nullif(lag(daily_revenue, 7) OVER w, 0) - 1 AS daily_revenue_roc_7,
  daily_revenue / nullif(lag(daily_revenue, 30) OVER w, 0) - 1 AS daily_revenue_roc_30
FROM s WINDOW w AS (PARTITION BY region, category ORDER BY date)
