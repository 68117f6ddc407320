WITH merged AS (
    SELECT coalesce(held.customer_id, offered.customer_id) AS customer_id,
           coalesce(held.order_id, offered.order_id) AS order_id,
           coalesce(offered.quantity_ordered, held.quantity_ordered) AS units,
           coalesce(offered.total_sale_amount, held.total_sale_amount) AS amount
    FROM fact_sales AS held FULL JOIN {{build_fact_sales}} AS offered USING (sale_id)
), located AS (
    SELECT customer_id, coalesce(offered.country, held.country) AS country,
           coalesce(offered.region, held.region) AS region
    FROM dim_customers AS held FULL JOIN {{build_dim_customers}} AS offered USING (customer_id)
)
SELECT country, region, count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
       sum(units)::BIGINT AS units_sold, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM merged JOIN located USING (customer_id)
GROUP BY ALL
