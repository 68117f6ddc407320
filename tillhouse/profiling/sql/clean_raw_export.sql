SELECT * EXCLUDE (batch_no, received_at, invoice_date), quantity * unit_price - discount AS calculated_revenue
FROM {{cleaned_lines}}
