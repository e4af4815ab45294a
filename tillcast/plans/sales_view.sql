{sales_rows}
