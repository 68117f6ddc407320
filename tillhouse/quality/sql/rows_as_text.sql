-- Every stored and staged row as a list of texts, key first, with the table whose constraints it must keep.
SELECT 'fact_sales' AS table_name, 'fact_sales' AS declared_as, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM fact_sales
UNION ALL SELECT 'dim_customers', 'dim_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_customers
UNION ALL SELECT 'dim_products', 'dim_products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_products
UNION ALL SELECT 'dim_shipping', 'dim_shipping', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_shipping
UNION ALL SELECT 'dim_payments', 'dim_payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_payments
UNION ALL SELECT 'dim_dates', 'dim_dates', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_dates
UNION ALL SELECT 'staged_facts', 'fact_sales', [UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)]
    FROM {{finite_staged_facts}}
UNION ALL SELECT 'staged_customers', 'dim_customers', [UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)]
    FROM staged_customers
UNION ALL SELECT 'staged_products', 'dim_products', [UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)]
    FROM {{finite_staged_products}}
