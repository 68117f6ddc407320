-- A stored row has no batch_no and comes before every offer.
SELECT product_id, first(product_name) OVER newest_first AS product_name, first(category) OVER newest_first AS category,
       brand, first(original_price) OVER newest_first AS original_price, inventory_stock
FROM (
    FROM dim_products
    UNION ALL BY NAME
    (SELECT DISTINCT ON (product_id, batch_no) * FROM {{product_lines}} ORDER BY line_id)
)
WINDOW newest_first AS (PARTITION BY product_id ORDER BY batch_no DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no NULLS FIRST) = 1
