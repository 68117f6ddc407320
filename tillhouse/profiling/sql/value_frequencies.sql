SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(line_id)) AS first_seen_rank, raw_value,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM invoice_lines
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (country, invoice_date, product_category, payment_mode, return_flag))
GROUP BY column_name, raw_value
