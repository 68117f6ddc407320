SELECT order_id, product_id, sale_date, count(*) AS line_count, count(DISTINCT batch_no) AS batch_count,
       arg_min(total_sale_amount, line_id) AS first_amount, arg_max(total_sale_amount, line_id) AS last_amount,
       first_amount <> last_amount OR arg_min(quantity_ordered, line_id) <> arg_max(quantity_ordered, line_id)
           AS overwritten,
       arg_min((customer_id, unit_price, discount_amount), line_id)
           <> arg_max((customer_id, unit_price, discount_amount), line_id) AS change_ignored
FROM {{sale_lines}}
GROUP BY order_id, product_id, sale_date
HAVING line_count > 1
