WITH s AS ({series_rows}),
p AS (
  SELECT region, category, date,
         CAST(row_number() OVER (PARTITION BY region, category ORDER BY date) - 1 AS INTEGER) AS position,
         count(*) OVER (PARTITION BY region, category) AS n
  FROM s
)
SELECT region, category, date, position,
       CASE WHEN position < floor(n * (1 - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM p
