SELECT customer_id, activity_month,
       date_diff('month', min(activity_month) OVER (PARTITION BY customer_id), activity_month)::INT AS period_index,
       count(DISTINCT order_id) AS order_count, sum(total_sale_amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS activity_month FROM fact_sales)
GROUP BY customer_id, activity_month
