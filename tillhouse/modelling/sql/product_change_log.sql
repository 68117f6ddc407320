SELECT product_id, batch_no, lag(product_name) OVER in_order AS old_product_name,
       lag(category) OVER in_order AS old_category, lag(original_price) OVER in_order AS old_original_price,
       product_name AS new_product_name, category AS new_category, original_price AS new_original_price
FROM (
    FROM dim_products
    UNION ALL BY NAME
    (SELECT DISTINCT ON (product_id, batch_no) * FROM {{product_lines}} ORDER BY line_id)
)
WINDOW in_order AS (PARTITION BY product_id ORDER BY batch_no NULLS FIRST)
QUALIFY old_product_name <> product_name OR old_category <> category OR old_original_price <> original_price
