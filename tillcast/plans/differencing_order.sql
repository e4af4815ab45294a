WITH d0 AS (SELECT region, category, date, coalesce(daily_revenue, 0) AS v FROM ({series_rows})),
d1 AS (SELECT region, category, date, v - lag(v) OVER (PARTITION BY region, category ORDER BY date) AS v FROM d0),
d2 AS (SELECT region, category, date, v - lag(v) OVER (PARTITION BY region, category ORDER BY date) AS v FROM d1),
d3 AS (SELECT region, category, date, v - lag(v) OVER (PARTITION BY region, category ORDER BY date) AS v FROM d2),
s AS (
  SELECT 0 AS d, * FROM d0 UNION ALL SELECT 1, * FROM d1 UNION ALL SELECT 2, * FROM d2 UNION ALL SELECT 3, * FROM d3
),
e AS (
  SELECT region, category, d, v,
    dense_rank() OVER (ORDER BY region, category, d) AS g,
    row_number() OVER (PARTITION BY region, category, d ORDER BY date) AS t,
    count(*) OVER (PARTITION BY region, category, d) AS n,
    v - avg(v) OVER (PARTITION BY region, category, d) AS e
  FROM s WHERE v IS NOT NULL
),
sums AS (SELECT *, sum(e) OVER (PARTITION BY g ORDER BY t) AS so_far, CAST(floor(4 * pow(n / 100.0, 0.25)) AS BIGINT) AS l FROM e),
neighbours AS (
  SELECT a.g, sum((1 - k / (a.l + 1.0)) * a.e * b.e) AS total
  FROM sums a JOIN range(1, 100) r(k) ON k <= a.l JOIN sums b ON b.g = a.g AND b.t = a.t - k
  GROUP BY a.g
),
tested AS (
  SELECT region, category, d, n AS rows,
    CASE WHEN min(v) < max(v) THEN
      sum(so_far * so_far) / (n * (sum(e * e) + 2 * coalesce(any_value(total), 0))) END AS statistic
  FROM sums LEFT JOIN neighbours USING (g)
  GROUP BY region, category, d, n
),
judged AS (SELECT *, coalesce(statistic < 0.463, true) AS stationary FROM tested)
SELECT region, category, d, rows, statistic, stationary FROM judged
QUALIFY NOT coalesce(bool_or(stationary) OVER (
  PARTITION BY region, category ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
