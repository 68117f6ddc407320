SELECT product_category, order_type,
       count(*) FILTER (return_flag = 'Yes') AS returned_lines, count(*) FILTER (return_flag = 'No') AS kept_lines,
       count(*) - returned_lines - kept_lines AS unknown_lines,
       round(100000 * returned_lines // nullif(returned_lines + kept_lines, 0) * 0.001, 2)::DECIMAL(5, 2) AS return_rate
FROM {{cleaned_lines}}
WHERE product_category IS NOT NULL AND order_type IS NOT NULL
GROUP BY product_category, order_type
