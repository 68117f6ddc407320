WITH sold AS (
    SELECT category, product_id, product_name, sum(quantity_ordered)::BIGINT AS units_sold,
           sum(total_sale_amount)::DECIMAL(20, 2) AS total_revenue, (total_revenue * 100)::BIGINT AS cents
    FROM fact_sales JOIN dim_products USING (product_id)
    GROUP BY category, product_id, product_name
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY cents DESC, product_id))::INT AS revenue_rank,
       product_id, product_name, units_sold, total_revenue,
       round(100000 * cents // nullif(sum(cents) OVER (PARTITION BY category), 0) * 0.001, 2)::DECIMAL(20, 2)
           AS category_share
FROM sold
QUALIFY revenue_rank <= 10
