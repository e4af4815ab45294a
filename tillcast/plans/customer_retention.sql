WITH bought AS (
  SELECT f.customer_id, CAST(date_trunc('month', d.date) AS DATE) AS month, f.revenue
  FROM fact_sales f JOIN dim_date d ON d.id = f.date_id
  WHERE f.customer_id IN (SELECT id FROM dim_customer)
),
first_month AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM first_month GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
  count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue, count(DISTINCT customer_id) / any_value(size) AS share
FROM bought JOIN first_month USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
