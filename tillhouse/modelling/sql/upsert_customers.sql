-- A stored row has no batch_no and comes before every offer.
SELECT customer_id, first_name, last_name, email, phone,
       first(country) OVER newest_first AS country, first(region) OVER newest_first AS region, created_at
FROM (
    FROM dim_customers
    UNION ALL BY NAME
    (SELECT DISTINCT ON (customer_id, batch_no) *, received_at AS created_at FROM {{customer_lines}} ORDER BY line_id)
)
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST) = 1
