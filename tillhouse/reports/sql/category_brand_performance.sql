WITH brands AS (
    SELECT category, brand, count(DISTINCT order_id) AS total_orders, sum(quantity_ordered)::BIGINT AS units_sold,
           sum(total_sale_amount)::DECIMAL(20, 2) AS total_revenue, (total_revenue * 100)::BIGINT AS cents
    FROM fact_sales JOIN dim_products USING (product_id)
    GROUP BY category, brand
)
SELECT * EXCLUDE (cents),
       round(100000 * cents // nullif((SELECT sum(cents) FROM brands), 0) * 0.001, 2)::DECIMAL(20, 2)
           AS revenue_percentage
FROM brands
