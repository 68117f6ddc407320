-- The product row that each loadable line would make.
SELECT product_id, description AS product_name, product_category AS category,
       'Brand_' || upper(replace(product_category[:3], 'ß', 'SS')) AS brand, unit_price AS original_price,
       (product_id::BIGINT % 500 + 10)::INT AS inventory_stock, batch_no, line_id
FROM {{sale_lines}}
