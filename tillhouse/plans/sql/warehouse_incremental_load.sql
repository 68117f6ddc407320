WITH sales AS {{sale_lines}}, offered (table_name, id) AS (
    SELECT 'dim_customers', customer_id FROM sales
    UNION SELECT 'dim_products', product_id FROM sales
    UNION SELECT 'dim_shipping', shipping_id FROM sales
    UNION SELECT 'dim_payments', payment_id FROM sales
    UNION SELECT 'dim_dates', date_actual::VARCHAR FROM {{build_dim_dates}}
    UNION SELECT 'fact_sales', sale_id FROM sales
), held (table_name, id) AS (
    SELECT 'dim_customers', customer_id FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_shipping', shipping_id FROM dim_shipping
    UNION ALL SELECT 'dim_payments', payment_id FROM dim_payments
    UNION ALL SELECT 'dim_dates', date_actual::VARCHAR FROM dim_dates
    UNION ALL SELECT 'fact_sales', sale_id FROM fact_sales
), paired AS (
    SELECT table_name, held.id AS held_id, offered.id AS offered_id FROM held FULL JOIN offered USING (table_name, id)
), names AS (
    SELECT unnest(['dim_customers', 'dim_products', 'dim_shipping', 'dim_payments', 'dim_dates', 'fact_sales'])
        AS table_name
)
SELECT table_name, count(held_id) AS rows_before, count(*) FILTER (held_id = offered_id) AS matched_keys,
       count(offered_id) FILTER (held_id IS NULL) AS inserted_keys, count(coalesce(held_id, offered_id)) AS rows_after
FROM names LEFT JOIN paired USING (table_name)
GROUP BY table_name
