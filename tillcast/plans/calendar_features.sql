WITH s AS ({series_rows})
SELECT region, category, date,
  CAST(row_number() OVER (PARTITION BY region, category ORDER BY date) - 1 AS INTEGER) AS trend,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM s
