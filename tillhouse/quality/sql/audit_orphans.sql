WITH facts AS (
    SELECT 'stored' AS scope, customer_id, product_id, shipping_id, payment_id, sale_date::VARCHAR AS sale_date
    FROM fact_sales
    UNION ALL
    SELECT 'staged', customer_id, product_id, shipping_id, payment_id, sale_date::VARCHAR FROM staged_facts
), stored_parents (column_name, id) AS (
    SELECT 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'shipping_id', shipping_id FROM dim_shipping
    UNION ALL SELECT 'payment_id', payment_id FROM dim_payments
    UNION ALL SELECT 'sale_date', date_actual::VARCHAR FROM dim_dates
), parents AS (
    SELECT unnest(['stored', 'staged']) AS scope, *, true AS found FROM stored_parents
    UNION SELECT 'staged', 'customer_id', customer_id, true FROM staged_customers
    UNION SELECT 'staged', 'product_id', product_id, true FROM staged_products
), uses AS (
    SELECT scope, column_name, id, id IS NULL AS is_null, id IS NOT NULL AND found IS NULL AS is_orphan
    FROM (FROM facts UNPIVOT INCLUDE NULLS (
        id FOR column_name IN (customer_id, product_id, shipping_id, payment_id, sale_date)))
    LEFT JOIN parents USING (scope, column_name, id)
), checks AS (
    SELECT scope, unnest(['customer_id', 'product_id', 'shipping_id', 'payment_id', 'sale_date']) AS column_name
    FROM (VALUES ('stored'), ('staged')) AS scopes (scope)
)
SELECT scope, column_name, count(is_null) AS fact_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT id) FILTER (is_orphan) AS orphan_keys
FROM checks LEFT JOIN uses USING (scope, column_name)
GROUP BY ALL
