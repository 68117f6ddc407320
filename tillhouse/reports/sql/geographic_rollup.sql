WITH placed AS (
    SELECT *, date_trunc('quarter', sale_date)::DATE AS sale_quarter, unnest(['region', 'country', 'total']) AS grain
    FROM fact_sales JOIN dim_customers USING (customer_id)
)
SELECT sale_quarter, grain, if(grain = 'total', NULL, country) AS country, if(grain = 'region', region, NULL) AS region,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS total_orders,
       sum(quantity_ordered)::BIGINT AS units_sold, sum(total_sale_amount)::DECIMAL(20, 2) AS total_revenue
FROM placed
GROUP BY 1, 2, 3, 4
