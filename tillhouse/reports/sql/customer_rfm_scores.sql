WITH customers AS (
    SELECT customer_id, ((SELECT max(sale_date) FROM fact_sales) - max(sale_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(total_sale_amount)::DECIMAL(20, 2) AS total_spend
    FROM fact_sales GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
