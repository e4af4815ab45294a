WITH t AS (SELECT count(*) AS n, max(created_at) AS m FROM fact_sales)
SELECT n AS row_count, m AS latest_created_at,
       CAST(n AS VARCHAR) || '_' || strftime(m AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       || CASE WHEN microsecond(m) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(microsecond(m) % 1000000 AS VARCHAR), 6, '0') END
       AS version
FROM t
