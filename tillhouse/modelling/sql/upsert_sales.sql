-- A stored row has no batch_no and comes before every line.
SELECT sale_id, customer_id, product_id, shipping_id, payment_id, sale_date, order_id,
       first(quantity_ordered) OVER newest_first AS quantity_ordered, unit_price, discount_amount, total_tax,
       first(total_sale_amount) OVER newest_first AS total_sale_amount, shipping_delay_days
FROM (FROM fact_sales UNION ALL BY NAME FROM {{sale_lines}})
WINDOW newest_first AS (PARTITION BY sale_id ORDER BY batch_no DESC NULLS LAST, line_id DESC)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_no NULLS FIRST, line_id) = 1
