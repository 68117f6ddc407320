SELECT line_id, batch_no, invoice_no, stock_code, customer_id,
       printf('%d-%02d-%02d', sale_year, sale_month, sale_day) AS sale_date_str, sale_date,
       concat_ws(',', if(keys_present, NULL, 'missing_key'), if(amounts_positive, NULL, 'non_positive_amount'),
                 if(date_in_window, NULL, 'date_out_of_window'), if(malformed_id, 'malformed_id', NULL),
                 if(within_limits, NULL, 'load_limit')) AS failed_rules
FROM {{judged_lines}}
WHERE NOT loadable
