WITH loaded AS (
  SELECT date_trunc('month', d.date)::DATE AS order_month, f.revenue,
    CAST(date_diff('month', date_trunc('month', d.date), date_trunc('month', f.created_at)) AS INTEGER) AS months_later
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.id
),
cells AS (SELECT order_month, months_later, count(*) AS orders, sum(revenue) AS revenue FROM loaded GROUP BY ALL)
SELECT c.order_month, c.months_later, c.orders, c.revenue,
  (SELECT count(*) FROM loaded l WHERE l.order_month = c.order_month AND l.months_later <= c.months_later) AS known_orders,
  (SELECT sum(revenue) FROM loaded l WHERE l.order_month = c.order_month AND l.months_later <= c.months_later) AS known_revenue,
  (SELECT count(*) FROM loaded l WHERE l.order_month = c.order_month AND l.months_later <= c.months_later)
    / (SELECT count(*) FROM loaded l WHERE l.order_month = c.order_month) AS known_share
FROM cells c
