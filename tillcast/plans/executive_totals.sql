WITH v AS ({sales_rows}),
t AS (SELECT coalesce(sum(revenue), 0) AS r, coalesce(sum(profit), 0) AS p FROM v)
SELECT r AS total_revenue, p AS total_profit, '$' || format('{:,.2f}', r) AS revenue_text, '$' || format('{:,.2f}', p) AS profit_text
FROM t
