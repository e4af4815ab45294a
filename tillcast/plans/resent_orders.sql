WITH c AS ({clean_lines})
SELECT c.order_id, count(*) AS lines, max(f.created_at) AS stored_created_at
FROM c JOIN fact_sales f ON f.source_order_id = c.order_id
WHERE c.reason IS NULL
GROUP BY c.order_id
