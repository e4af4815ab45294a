WITH v AS ({sales_rows}),
vals AS (
  SELECT DISTINCT 'region' AS domain, region AS value, 0 AS y FROM v WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category, 0 FROM v WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM v WHERE year IS NOT NULL
)
SELECT domain, value,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY y DESC, value COLLATE "binary") AS INTEGER) AS position
FROM vals
