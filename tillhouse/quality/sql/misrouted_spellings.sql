WITH choices (column_name, label, assigned, intended) AS (VALUES
    ('country', 'India', 'UPS', 'Blue Dart'),
    ('country', 'USA', 'UPS', 'FedEx'),
    ('country', 'UK', 'UPS', 'DHL'),
    ('payment_mode', 'Card', 'Cash_On_Delivery', 'Visa'),
    ('payment_mode', 'Upi', 'Cash_On_Delivery', 'PhonePe')
)
SELECT column_name, spelling, assigned, intended, count(*) AS line_count,
       sum(total_sale_amount)::DECIMAL(20, 2) AS revenue
FROM (UNPIVOT {{sale_lines}} ON country, payment_mode INTO NAME column_name VALUE spelling)
JOIN choices USING (column_name)
WHERE spelling <> label AND upper(regexp_replace(spelling, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) = upper(label)
GROUP BY ALL
