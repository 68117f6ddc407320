SELECT *, round(100 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 1)::DECIMAL(20, 1) AS share_percentage
FROM (
    SELECT payment_mode, coalesce(sum(revenue), 0) AS total_revenue
    FROM {{cleaned_lines}} WHERE payment_mode IS NOT NULL GROUP BY payment_mode
)
