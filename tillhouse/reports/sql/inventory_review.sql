-- The days of cover are rounded in whole hundredths.
WITH used AS (
    SELECT *, max(sale_date) OVER () - sale_date < 90 AS is_recent FROM fact_sales SEMI JOIN dim_products USING (product_id)
), totals AS (
    SELECT product_id, inventory_stock, coalesce(sum(total_sale_amount), 0)::DECIMAL(20, 2) AS total_revenue,
           max(sale_date) AS last_sale_date, coalesce(sum(quantity_ordered) FILTER (is_recent), 0)::BIGINT AS recent_units
    FROM dim_products LEFT JOIN used USING (product_id)
    GROUP BY product_id, inventory_stock
), ranked AS (
    SELECT *, sum(total_revenue) OVER () AS overall,
           sum(total_revenue) OVER (ORDER BY total_revenue DESC) - sum(total_revenue) OVER (PARTITION BY total_revenue)
               AS higher
    FROM totals
)
SELECT product_id, inventory_stock, total_revenue, last_sale_date,
       CASE WHEN higher < 0.8 * overall THEN 'A' WHEN higher < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class,
       recent_units,
       if(recent_units > 0,
          sign(inventory_stock) * ((18000 * abs(inventory_stock::BIGINT) + recent_units) // (2 * recent_units)) * 0.01,
          NULL)::DECIMAL(20, 2) AS days_of_cover
FROM ranked
