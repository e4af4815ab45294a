WITH v AS ({sales_rows}),
a AS (SELECT profit_status, count(DISTINCT order_id) AS nr_comenzi FROM v GROUP BY profit_status)
SELECT profit_status, nr_comenzi, nr_comenzi / sum(nr_comenzi) OVER () AS share FROM a
