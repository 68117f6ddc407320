SELECT sale_id, order_id, sale_date, quantity_ordered, total_sale_amount,
       total_sale_amount - discount_amount AS net_amount,
       shipping_delay_days, country, region, product_name, category, brand, shipping_carrier, payment_method,
       day_name, week_of_year, quarter_actual, year_actual
FROM fact_sales
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_shipping USING (shipping_id)
LEFT JOIN dim_payments USING (payment_id)
LEFT JOIN dim_dates ON date_actual = sale_date
