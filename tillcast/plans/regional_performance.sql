WITH v AS ({sales_rows}),
a AS (SELECT region, sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders FROM v GROUP BY region)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS rank FROM a
