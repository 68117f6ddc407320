WITH facts AS (
    SELECT 'stored' AS scope, sale_id IS NULL AS no_key, sale_date,
           quantity_ordered <= 0 OR unit_price <= 0 OR total_sale_amount <= 0 AS not_positive
    FROM fact_sales
    UNION ALL
    SELECT 'staged', sale_id IS NULL, sale_date, quantity_ordered <= 0 OR unit_price <= 0 OR total_sale_amount <= 0
    FROM {{finite_staged_facts}}
), results (scope, check_name, violations, extreme_date) AS (
    SELECT scope, unnest(['positive_amounts', 'sale_key', 'before_launch', 'after_today']),
           unnest([count(*) FILTER (not_positive), count(*) FILTER (no_key),
                   count(*) FILTER (sale_date < DATE '2020-01-01'), count(*) FILTER (sale_date > DATE '2025-06-30')]),
           unnest([NULL, NULL, min(sale_date), max(sale_date)])
    FROM (VALUES ('stored'), ('staged')) AS scopes (scope) LEFT JOIN facts USING (scope)
    GROUP BY scope
    UNION ALL SELECT 'stored', 'customer_key', count(*) - count(customer_id), NULL FROM dim_customers
    UNION ALL SELECT 'staged', 'customer_key', count(*) - count(customer_id), NULL FROM staged_customers
    UNION ALL SELECT 'stored', 'product_key', count(*) - count(product_id), NULL FROM dim_products
    UNION ALL SELECT 'staged', 'product_key', count(*) - count(product_id), NULL FROM staged_products
    UNION ALL
    SELECT scope, replace(column_name, '_id', '_orphans'), null_rows + orphan_rows, NULL
    FROM {{audit_orphans}} WHERE column_name IN ('customer_id', 'product_id')
)
SELECT scope, check_name, violations, violations = 0 AS passed, extreme_date FROM results
