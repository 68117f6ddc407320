WITH whole_orders AS (
    SELECT date_trunc('month', min(sale_date))::DATE AS order_month, sum(total_sale_amount) AS worth, count(*) AS lines
    FROM fact_sales GROUP BY order_id
)
SELECT order_month, count(*) AS order_count, sum(lines)::BIGINT AS line_count,
       count(*) FILTER (lines > 1) AS multi_line_orders,
       round((sum(worth) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(20, 2) AS mean_order_value,
       list_sort(list(worth))[(count(*) + 1) // 2]::DECIMAL(20, 2) AS median_order_value,
       max(worth)::DECIMAL(20, 2) AS max_order_value
FROM whole_orders
GROUP BY order_month
