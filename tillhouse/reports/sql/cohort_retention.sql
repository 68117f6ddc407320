SELECT strftime(cohort_month, '%Y-%m') AS cohort, cohort_size, period_index AS retention_period_month,
       count(*) AS active_customer_count,
       round(100000 * count(*) // cohort_size * 0.001, 2)::DECIMAL(5, 2) AS retention_rate_percentage
FROM {{customer_activity}} JOIN {{customer_cohorts}} USING (customer_id)
GROUP BY cohort_month, cohort_size, period_index
