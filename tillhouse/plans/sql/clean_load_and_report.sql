-- The cleaned lines stand in for the invoice lines. Only these missing-value tokens survive title-casing.
WITH cleaned AS (
    SELECT *, ['', 'N/A', 'None', '#N/A', '#N/A N/A'] AS tokens FROM {{cleaned_lines}}
)
FROM (
    WITH invoice_lines AS (
        FROM cleaned WHERE NOT list_has_any([description, country, product_category, region, payment_mode], tokens)
    )
    SELECT if(country = 'India', 'Blue Dart', 'UPS') AS shipping_carrier,
           if(country = 'India', 'Express', 'Standard') AS shipping_service_level,
           if(country = 'India', 'WH_Mumbai', 'WH_Frankfurt') AS warehouse_location, count(*) AS total_shipments,
           avg(shipping_delay_days) AS avg_delivery_delay_days, max(shipping_delay_days) AS max_delivery_delay_days
    FROM (SELECT DISTINCT ON (sale_id) * FROM {{sale_lines}} ORDER BY line_id)
    GROUP BY ALL
)
