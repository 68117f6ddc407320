WITH raw AS (
    UNPIVOT invoice_lines ON description, country, product_category, region, weekday, order_type, payment_mode
    INTO NAME column_name VALUE spelling
), cleaned AS (
    UNPIVOT {{cleaned_lines}} ON description, country, product_category, region, weekday, order_type, payment_mode
    INTO NAME column_name VALUE label
), spellings AS (
    SELECT column_name, label, spelling, count(*) AS lines
    FROM raw JOIN cleaned USING (line_id, column_name) GROUP BY ALL
)
SELECT column_name, label, count(*) AS spelling_count, sum(lines)::BIGINT AS line_count,
       sum(if(spelling <> label, lines, 0))::BIGINT AS changed_lines,
       first(spelling ORDER BY lines DESC, spelling) AS commonest_spelling
FROM spellings
GROUP BY ALL
