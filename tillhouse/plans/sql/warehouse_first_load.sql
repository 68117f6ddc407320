SELECT sale_id, customer_id, product_id, sale_date, quantity_ordered, total_sale_amount,
       country, region, product_name, category
FROM {{build_fact_sales}}
JOIN {{build_dim_customers}} USING (customer_id)
JOIN {{build_dim_products}} USING (product_id)
