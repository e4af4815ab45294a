SELECT
  src_file,
  line_no,
  raw_order_id,
  order_id,
  order_date,
  product_name, category, subcategory, customer_name, city, country, region, segment, email,
  quantity,
  CASE WHEN quantity <> 0 THEN revenue / quantity END AS unit_price,
  revenue, discount, profit,
  CASE
    WHEN order_date IS NULL THEN 'bad_date'
    WHEN quantity IS NULL THEN 'bad_quantity'
    WHEN revenue IS NULL THEN 'bad_revenue'
    WHEN order_id IS NULL THEN 'missing_order_id'
  END AS reason
FROM (
  SELECT
    src_file, line_no,
    order_id AS raw_order_id,
    nullif(regexp_replace(order_id, '^[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS order_id,
    CAST(coalesce(
      try_strptime(order_date, '%m/%d/%Y'),
      try_strptime(order_date, '%Y-%m-%d'),
      try_strptime(order_date, '%d.%m.%Y'),
      try_strptime(order_date, '%m/%d/%Y %H:%M')) AS DATE) AS order_date,
    product_name, category, sub_category AS subcategory, customer_name, city, country, region, segment,
    coalesce(email, 'email@customer.com') AS email,
    CASE WHEN regexp_full_match(q, '([+-]?[0-9]+)(\.0+)?')
         THEN TRY_CAST(regexp_extract(q, '^[+-]?[0-9]+') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(s AS DOUBLE) END AS revenue,
    CASE WHEN regexp_full_match(di, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(di AS DOUBLE) END AS discount,
    CASE WHEN regexp_full_match(pr, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(pr AS DOUBLE) END AS profit
  FROM (
    SELECT *,
      regexp_replace(quantity, '^[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS q,
      regexp_replace(sales, '^[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS s,
      regexp_replace(discount, '^[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS di,
      regexp_replace(profit, '^[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x0b\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS pr
    FROM order_lines
  )
)
