WITH names AS (
    SELECT unnest(['quantity', 'unit_price', 'discount', 'revenue', 'sale_year', 'sale_month', 'sale_day', 'sale_hour'])
        AS column_name
), cells AS (
    UNPIVOT (SELECT quantity, unit_price, discount, revenue, COLUMNS('sale_.*')::DOUBLE FROM {{finite_lines}})
    ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT column_name, count(number) AS value_count, avg(number) AS mean, stddev_samp(number) AS std_dev,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50,
       quantile_cont(number, 0.75) AS q75, max(number) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
