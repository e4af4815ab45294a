WITH v AS ({sales_rows}),
t AS (SELECT count(DISTINCT order_id) AS o, coalesce(sum(revenue), 0) AS r, coalesce(sum(profit), 0) AS p FROM v)
SELECT o AS total_orders, r AS total_revenue, p AS total_profit,
       CASE WHEN r > 0 THEN p / r * 100 ELSE 0 END AS profit_margin,
       CASE WHEN o > 0 THEN r / o ELSE 0 END AS avg_order_value
FROM t
