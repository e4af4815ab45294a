WITH s AS ({series_rows}),
p AS (
  SELECT region, category, date,
         row_number() OVER (PARTITION BY region, category ORDER BY date) - 1 AS pos,
         count(*) OVER (PARTITION BY region, category) AS n
  FROM s
),
f AS (SELECT p.*, k.fold, n // 4 AS m FROM p CROSS JOIN (SELECT unnest([0, 1, 2]) AS fold) k)
SELECT region, category, CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN pos < n - (3 - fold) * m THEN 'train' ELSE 'test' END AS role
FROM f
WHERE m > 0 AND pos < n - (2 - fold) * m
