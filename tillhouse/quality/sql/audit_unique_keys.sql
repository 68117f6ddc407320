WITH names AS (
    SELECT unnest(['fact_sales', 'dim_customers', 'dim_products', 'dim_shipping', 'dim_payments', 'dim_dates',
                   'staged_facts', 'staged_customers', 'staged_products']) AS table_name
), ids AS (
    SELECT table_name, cells[1] AS id, count(*) AS copies, count(DISTINCT cells) AS versions
    FROM {{rows_as_text}} GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(id) FILTER (copies > 1) AS repeated_keys,
       row_count - null_keys - count(id) AS surplus_rows,
       count(id) FILTER (versions > 1) AS conflicting_keys
FROM names LEFT JOIN ids USING (table_name)
GROUP BY table_name
