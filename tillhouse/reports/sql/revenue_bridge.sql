-- Each volume term is rounded in whole cents.
WITH sold AS (
    SELECT category, product_id, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(quantity_ordered) AS units, sum(total_sale_amount) AS amount
    FROM fact_sales JOIN dim_products USING (product_id)
    WHERE quantity_ordered > 0
    GROUP BY ALL
), earlier AS (
    SELECT category, product_id, (sale_month + INTERVAL 1 YEAR)::DATE AS sale_month, units AS old_units, amount AS old_amount
    FROM sold
), compared AS (
    SELECT *, (units - old_units) * (old_amount * 100)::HUGEINT AS scaled,
           sign(scaled) * ((2 * abs(scaled) + old_units) // (2 * old_units)) AS volume_cents
    FROM sold FULL JOIN earlier USING (category, product_id, sale_month)
    WHERE sale_month BETWEEN (SELECT min(sale_month) FROM earlier) AND (SELECT max(sale_month) FROM sold)
)
SELECT category, sale_month, coalesce(sum(old_amount), 0)::DECIMAL(20, 2) AS prior_revenue,
       coalesce(sum(amount) FILTER (old_amount IS NULL), 0)::DECIMAL(20, 2) AS gained_revenue,
       coalesce(sum(old_amount) FILTER (amount IS NULL), 0)::DECIMAL(20, 2) AS lost_revenue,
       (coalesce(sum(volume_cents), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS volume_effect,
       (coalesce(sum(amount - old_amount), 0) - volume_effect)::DECIMAL(20, 2) AS price_effect,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM compared
GROUP BY category, sale_month
