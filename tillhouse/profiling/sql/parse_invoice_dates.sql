-- Text parses if writing the parsed time out again gives the same text.
SELECT line_id, invoice_date,
       if(year(guess) BETWEEN 1000 AND 9999 AND strftime(guess, '%Y-%m-%d %H:%M:%S') = invoice_date, guess, NULL)
           AS invoice_ts,
       CASE WHEN invoice_date IS NULL THEN 'missing' WHEN invoice_ts IS NULL THEN 'unparsed' ELSE 'parsed' END
           AS status,
       invoice_ts::DATE = sale_date AS matches_sale_date
FROM (SELECT *, try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS guess FROM {{judged_lines}})
