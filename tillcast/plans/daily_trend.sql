WITH v AS ({sales_rows})
SELECT date, sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS nr_orders FROM v GROUP BY date
