-- The raw lines with their seven labels stripped and title-cased.
SELECT * EXCLUDE (labels) REPLACE (
    labels[1] AS description, labels[2] AS country, labels[3] AS product_category, labels[4] AS region,
    labels[5] AS weekday, labels[6] AS order_type, labels[7] AS payment_mode)
FROM (
    SELECT *, list_transform(
        [description, country, product_category, region, weekday, order_type, payment_mode],
        lambda text: if(text IS NULL, NULL, coalesce(array_to_string(list_transform(
            regexp_extract_all(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                               '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:])), ''), ''))) AS labels
    FROM {{finite_lines}}
)
