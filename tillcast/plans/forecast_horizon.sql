WITH s AS ({series_rows}),
l AS (SELECT region, category, max(date) AS last FROM s GROUP BY region, category)
SELECT region, category, CAST(last + CAST(step AS INTEGER) AS DATE) AS date, CAST(step AS INTEGER) AS step
FROM l, range(1, 31) t(step)
