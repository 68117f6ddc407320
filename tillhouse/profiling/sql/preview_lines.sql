SELECT batch_no, (row_number() OVER (PARTITION BY batch_no ORDER BY line_id))::INT AS line_no, line_id,
       invoice_no, stock_code, description, invoice_date, quantity, unit_price, discount, revenue,
       quantity * unit_price - discount AS calculated_revenue
FROM {{finite_lines}}
QUALIFY line_no <= 5
