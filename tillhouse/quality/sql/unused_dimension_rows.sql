SELECT 'dim_customers' AS table_name, customer_id AS key_value
FROM dim_customers ANTI JOIN fact_sales USING (customer_id)
UNION ALL SELECT 'dim_products', product_id FROM dim_products ANTI JOIN fact_sales USING (product_id)
UNION ALL SELECT 'dim_shipping', shipping_id FROM dim_shipping ANTI JOIN fact_sales USING (shipping_id)
UNION ALL SELECT 'dim_payments', payment_id FROM dim_payments ANTI JOIN fact_sales USING (payment_id)
UNION ALL SELECT 'dim_dates', date_actual::VARCHAR FROM dim_dates ANTI JOIN fact_sales ON sale_date = date_actual
