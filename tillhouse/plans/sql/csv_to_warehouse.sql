-- The landed records stand in for the invoice lines, and the warehouse starts empty.
WITH invoice_lines AS (
    SELECT *, row_id AS line_id, NULL::TIMESTAMP AS received_at
    FROM {{csv_scan}}
    JOIN (SELECT file_name, min(row_id) AS batch_no FROM landed_csv_rows GROUP BY file_name) USING (file_name)
)
SELECT sale_id, order_id, product_id, first(customer_id ORDER BY batch_no, line_id) AS customer_id, sale_date,
       last(quantity_ordered ORDER BY batch_no, line_id) AS quantity_ordered,
       last(total_sale_amount ORDER BY batch_no, line_id) AS total_sale_amount
FROM {{sale_lines}}
GROUP BY sale_id, order_id, product_id, sale_date
