WITH x AS (SELECT level, region, category, date, coalesce(daily_revenue, 0) AS x FROM ({daily_series_slices})),
judged AS (
  SELECT *, count(*) OVER w AS known, avg(x) OVER w AS mean, min(x) OVER w AS low, max(x) OVER w AS high,
    list(x) OVER w AS earlier
  FROM x
  WINDOW w AS (PARTITION BY level, region, category ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
ranged AS (
  SELECT *, CASE WHEN low = high THEN low ELSE mean END AS expected,
    CASE WHEN low = high THEN 0 ELSE list_stddev_samp(earlier) END AS deviation
  FROM judged WHERE known = 30
)
SELECT level, region, category, date, x AS daily_revenue, expected, deviation,
  CASE WHEN x > expected THEN 'high' ELSE 'low' END AS direction
FROM ranged WHERE abs(x - expected) > 3 * deviation
