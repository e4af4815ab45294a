WITH v AS ({sales_rows})
SELECT * FROM v WHERE year = (SELECT max(year) FROM v)
