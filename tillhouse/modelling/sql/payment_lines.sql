-- The payment row that each loadable line would make.
SELECT payment_id, payment_mode AS payment_method,
       CASE payment_mode WHEN 'Card' THEN 'Visa' WHEN 'Upi' THEN 'PhonePe' ELSE 'Cash_On_Delivery' END AS card_provider,
       country AS billing_country, batch_no, line_id
FROM {{sale_lines}}
