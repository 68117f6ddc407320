WITH purchases AS (
    SELECT customer_id, sale_date, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM (FROM fact_sales UNION ALL BY NAME FROM {{sale_lines}})
), placed AS (
    SELECT customer_id, strftime(first_day, '%Y-%m') AS cohort,
           date_diff('month', date_trunc('month', first_day), date_trunc('month', sale_date))::INT
               AS retention_period_month
    FROM purchases
)
SELECT cohort, retention_period_month, cohort_size, count(DISTINCT customer_id) AS active_customer_count
FROM placed JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort) USING (cohort)
GROUP BY ALL
