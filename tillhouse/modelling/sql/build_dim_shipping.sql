SELECT DISTINCT ON (shipping_id) shipping_id, shipping_carrier, shipping_service_level, warehouse_location
FROM (SELECT DISTINCT ON (region, country) * FROM {{shipping_lines}} ORDER BY line_id)
ORDER BY line_id DESC
