WITH activity AS {{customer_activity}}, months AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE AS activity_month
    FROM activity
), carried AS (
    SELECT customer_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month, true AS was_active FROM activity
)
SELECT activity_month, count(period_index) AS active_customers, count(*) FILTER (period_index = 0) AS new_customers,
       count(period_index) FILTER (was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS returning_customers,
       count(*) FILTER (was_active AND period_index IS NULL) AS lapsed_customers
FROM months LEFT JOIN (FROM activity FULL JOIN carried USING (customer_id, activity_month)) USING (activity_month)
GROUP BY activity_month
