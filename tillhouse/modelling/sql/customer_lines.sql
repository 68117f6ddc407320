-- The customer row that each loadable line would make.
SELECT customer_id, 'CustomerFirst_' || customer_id AS first_name, 'CustomerLast_' || customer_id AS last_name,
       'customer_' || customer_id || '@retail-platform.com' AS email,
       printf('+1-555-%04d', customer_id::BIGINT % 10000) AS phone, country, region, received_at, batch_no, line_id
FROM {{sale_lines}}
