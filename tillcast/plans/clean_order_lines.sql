WITH c AS ({clean_lines})
SELECT src_file, line_no, order_id, order_date, product_name, category, subcategory, customer_name, city, country,
       region, segment, email, quantity, unit_price, revenue, discount, profit
FROM c
WHERE reason IS NULL OR reason = 'missing_order_id'
