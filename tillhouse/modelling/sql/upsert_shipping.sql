SELECT DISTINCT ON (shipping_id) shipping_id, shipping_carrier, shipping_service_level, warehouse_location
FROM (
    FROM dim_shipping
    UNION ALL BY NAME
    (SELECT DISTINCT ON (batch_no, region, country) * FROM {{shipping_lines}} ORDER BY line_id)
)
ORDER BY batch_no DESC NULLS LAST, line_id DESC
