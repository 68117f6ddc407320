SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (
    SELECT customer_id, min(sale_date) AS first_sale_date, date_trunc('month', first_sale_date)::DATE AS cohort_month
    FROM fact_sales GROUP BY customer_id
)
