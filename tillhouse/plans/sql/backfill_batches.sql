-- Rebuilds every sale as of each batch from its stored row and its lines so far.
WITH states AS (
    SELECT batches.batch_no, sale_id,
           first(order_id ORDER BY versions.batch_no NULLS FIRST, line_id) AS order_id,
           first(discount_amount ORDER BY versions.batch_no NULLS FIRST, line_id) AS discount,
           last(quantity_ordered ORDER BY versions.batch_no NULLS FIRST, line_id) AS units,
           last(total_sale_amount ORDER BY versions.batch_no NULLS FIRST, line_id) AS amount
    FROM (SELECT DISTINCT batch_no FROM invoice_lines) AS batches
    LEFT JOIN (FROM fact_sales UNION ALL BY NAME FROM {{sale_lines}}) AS versions
        ON coalesce(versions.batch_no <= batches.batch_no, true)
    GROUP BY batches.batch_no, sale_id
)
SELECT batch_no, count(sale_id) AS sale_count, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(units), 0)::BIGINT AS total_units_sold, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gross_revenue,
       coalesce(sum(discount), 0)::DECIMAL(20, 2) AS total_discounts_given,
       (gross_revenue - total_discounts_given)::DECIMAL(20, 2) AS net_revenue
FROM states
GROUP BY batch_no
