WITH months AS (
    SELECT shipping_carrier, date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS total_shipments,
           count(*) FILTER (shipping_delay_days > 0) AS delayed_shipments, avg(shipping_delay_days) AS mean_delay_days,
           list_sort(list(shipping_delay_days)) AS delays
    FROM fact_sales JOIN dim_shipping USING (shipping_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(total_shipments + 1) // 2] AS median_delay_days,
       delays[(95 * total_shipments + 99) // 100] AS p95_delay_days, delays[-1] AS max_delay_days
FROM months
