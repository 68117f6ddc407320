WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM fact_sales
), daily AS (
    SELECT sale_date, count(DISTINCT order_id) AS total_orders,
           coalesce(sum(quantity_ordered), 0)::BIGINT AS units_sold,
           coalesce(sum(total_sale_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM days LEFT JOIN fact_sales USING (sale_date) GROUP BY sale_date
)
SELECT *, (sum(revenue) OVER (ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY sale_date))::DECIMAL(20, 2) AS running_revenue
FROM daily
