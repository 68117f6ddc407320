SELECT sale_date, count(*) AS sale_count, count(DISTINCT order_id) AS total_orders,
       sum(quantity_ordered)::BIGINT AS units_sold, sum(total_sale_amount)::DECIMAL(20, 2) AS revenue
FROM {{last_lines}}
GROUP BY sale_date
