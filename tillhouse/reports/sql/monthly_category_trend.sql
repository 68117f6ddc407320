WITH months AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS sale_month,
           sum(total_sale_amount)::DECIMAL(20, 2) AS revenue, (revenue * 100)::BIGINT AS cents
    FROM fact_sales JOIN dim_products USING (product_id)
    GROUP BY category, sale_month
)
SELECT this.category, this.sale_month, this.revenue,
       month_ago.revenue AS prior_month_revenue, year_ago.revenue AS prior_year_revenue,
       round(100000 * (this.cents - month_ago.cents) // nullif(month_ago.cents, 0) * 0.001, 2)::DECIMAL(20, 2)
           AS month_growth,
       round(100000 * (this.cents - year_ago.cents) // nullif(year_ago.cents, 0) * 0.001, 2)::DECIMAL(20, 2)
           AS year_growth
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.category = this.category AND month_ago.sale_month = this.sale_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.category = this.category AND year_ago.sale_month = this.sale_month - INTERVAL 1 YEAR
