WITH c AS ({clean_lines})
SELECT DISTINCT order_date AS date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(weekofyear(order_date) AS INTEGER) AS week
FROM c
WHERE (reason IS NULL OR reason = 'missing_order_id') AND order_date NOT IN (SELECT date FROM dim_date)
