WITH raw AS (
    SELECT * EXCLUDE (line_id, batch_no, received_at) FROM {{finite_lines}}
), alike AS (
    SELECT 'all_columns' AS scope, copies FROM (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
    UNION ALL
    SELECT 'without_invoice_date', copies
    FROM (SELECT * EXCLUDE (invoice_date), count(*) AS copies FROM raw GROUP BY ALL)
)
SELECT scope, coalesce(sum(copies), 0)::BIGINT AS total_lines, coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_lines,
       count(*) FILTER (copies > 1) AS repeated_groups, coalesce(max(copies), 0) AS largest_group
FROM (VALUES ('all_columns'), ('without_invoice_date')) AS scopes (scope) LEFT JOIN alike USING (scope)
GROUP BY scope
