SELECT DISTINCT ON (customer_id) * EXCLUDE (received_at, batch_no, line_id) FROM {{customer_lines}} ORDER BY line_id
