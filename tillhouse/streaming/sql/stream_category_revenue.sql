SELECT category, brand, count(*) AS sale_count, sum(quantity_ordered)::BIGINT AS units_sold,
       sum(total_sale_amount)::DECIMAL(20, 2) AS total_revenue
FROM {{last_lines}} LEFT JOIN dim_products USING (product_id)
GROUP BY ALL
