SELECT country, region, count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
       sum(quantity_ordered)::BIGINT AS units_sold, sum(total_sale_amount)::DECIMAL(20, 2) AS total_revenue
FROM fact_sales JOIN dim_customers USING (customer_id)
GROUP BY ALL
