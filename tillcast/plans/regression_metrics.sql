WITH s AS ({series_rows}),
p AS (
  SELECT region, category, daily_revenue AS actual,
         coalesce(lag(daily_revenue, 7) OVER (PARTITION BY region, category ORDER BY date), 0) AS prediction,
         row_number() OVER (PARTITION BY region, category ORDER BY date) - 1 AS pos,
         count(*) OVER (PARTITION BY region, category) AS n
  FROM s
),
q AS (
  SELECT region, category, actual, prediction,
         CASE WHEN pos < floor(n * (1 - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM p
),
m AS (SELECT *, avg(actual) OVER (PARTITION BY region, category, split) AS mean_actual FROM q)
SELECT region, category, split, count(*) AS rows,
       CASE WHEN sum((actual - mean_actual) ^ 2) > 0
            THEN 1 - sum((actual - prediction) ^ 2) / sum((actual - mean_actual) ^ 2) END AS r2,
       avg(abs(actual - prediction)) AS mae,
       avg(CASE WHEN actual <> 0 THEN abs((actual - prediction) / actual) END) AS mape
FROM m GROUP BY region, category, split
