-- The inner name invoice_lines hides the table, so that the repaired lines are judged by the same rules.
WITH loaded AS (
    FROM {{sale_lines}}
), rejected AS (
    SELECT raw.*, if(judged.sale_date IS NULL, invoice_ts, NULL) AS till
    FROM invoice_lines AS raw JOIN {{judged_lines}} AS judged USING (line_id) JOIN {{parse_invoice_dates}} USING (line_id)
    WHERE NOT loadable
), recovered AS (
    WITH invoice_lines AS (
        SELECT * REPLACE (
            if(isfinite(discount), discount, 0) AS discount, coalesce(year(till)::INT, sale_year) AS sale_year,
            coalesce(month(till)::INT, sale_month) AS sale_month, coalesce(day(till)::INT, sale_day) AS sale_day)
        FROM rejected
    )
    SELECT *, true AS is_recovered FROM {{sale_lines}}
)
SELECT sale_id, count(is_recovered) AS recovered_lines, arg_max(quantity_ordered, line_id) AS quantity_ordered,
       arg_max(total_sale_amount, line_id) AS total_sale_amount,
       CASE WHEN count(is_recovered) = count(*) THEN 'inserted'
            WHEN max(line_id) = max(line_id) FILTER (is_recovered) THEN 'updated' ELSE 'superseded' END AS outcome
FROM (SELECT sale_id FROM fact_sales UNION ALL BY NAME FROM loaded UNION ALL BY NAME FROM recovered)
GROUP BY sale_id
HAVING recovered_lines > 0
