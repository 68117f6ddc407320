-- The last loadable line of each sale.
SELECT DISTINCT ON (order_id, product_id, sale_date) * FROM {{sale_lines}} ORDER BY batch_no DESC, line_id DESC
