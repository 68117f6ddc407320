SELECT shipping_carrier, shipping_service_level, warehouse_location, count(*) AS total_shipments,
       avg(shipping_delay_days) AS avg_delivery_delay_days, max(shipping_delay_days) AS max_delivery_delay_days
FROM fact_sales JOIN dim_shipping USING (shipping_id)
GROUP BY ALL
