-- The loadable lines in the warehouse's keys and types.
SELECT md5(ids[1] || '_' || ids[2] || '_' || sale_date)[:16] AS sale_id, ids[3] AS customer_id, ids[2] AS product_id,
       upper(replace('SHIP_' || region || '_' || country, 'ß', 'SS')) AS shipping_id,
       upper(replace('PAY_' || payment_mode || '_' || country, 'ß', 'SS')) AS payment_id,
       sale_date, ids[1] AS order_id, trunc(quantity)::INT AS quantity_ordered,
       cents[1]::DECIMAL(10, 2) AS unit_price, cents[2]::DECIMAL(10, 2) AS discount_amount,
       printf('%.2f', revenue * 0.05::DOUBLE)::DECIMAL(10, 2) AS total_tax,
       cents[3]::DECIMAL(10, 2) AS total_sale_amount,
       if(order_type = 'Online', (sale_hour % 4 + 4) % 4 + 1, 0) AS shipping_delay_days,
       line_id, batch_no, received_at, country, region, payment_mode, description, product_category, return_flag
FROM {{judged_lines}}
WHERE loadable
