-- The shipping row that each loadable line would make.
SELECT shipping_id, coalesce(carrier, 'UPS') AS shipping_carrier,
       coalesce(service, 'Standard') AS shipping_service_level,
       coalesce(warehouse, 'WH_Frankfurt') AS warehouse_location, region, country, batch_no, line_id
FROM {{sale_lines}}
LEFT JOIN (VALUES
    ('India', 'Blue Dart', 'Express', 'WH_Mumbai'),
    ('USA', 'FedEx', 'Next-Day', 'WH_Chicago'),
    ('UK', 'DHL', 'Economy', 'WH_London')
) AS routes (country, carrier, service, warehouse) USING (country)
