SELECT customer_id, batch_no, lag(country) OVER in_order AS old_country, lag(region) OVER in_order AS old_region,
       country AS new_country, region AS new_region
FROM (
    FROM dim_customers
    UNION ALL BY NAME
    (SELECT DISTINCT ON (customer_id, batch_no) * FROM {{customer_lines}} ORDER BY line_id)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
QUALIFY old_country <> new_country OR old_region <> new_region
