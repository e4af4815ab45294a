WITH v AS ({sales_rows}),
a AS (SELECT category, sum(revenue) AS revenue, sum(profit) AS profit, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM v GROUP BY category)
SELECT category, revenue, profit, quantity,
       round_even(profit / nullif(revenue, 0) * 100, 2) AS profit_rate,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
FROM a
