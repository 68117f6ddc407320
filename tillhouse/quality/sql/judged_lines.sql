-- The raw lines with their sale date, canonical ids, money in cents and the verdict on each rule.
WITH derived AS (
    SELECT *,
           if(sale_year BETWEEN 1000 AND 9999, try(make_date(sale_year, sale_month, sale_day)), NULL) AS sale_date,
           list_transform([invoice_no, stock_code, customer_id], lambda id: if(
               regexp_full_match(id, '[0-9]{1,18}(\.[0-9]+)?'), try_cast(split_part(id, '.', 1) AS BIGINT)::VARCHAR,
               NULL
           )) AS ids,
           list_transform([unit_price, discount, revenue],
                          lambda amount: round(try_cast(amount::VARCHAR AS DECIMAL(38, 22)), 2)) AS cents
    FROM {{finite_lines}}
), judged AS (
    SELECT *,
           invoice_no IS NOT NULL AND stock_code IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
               AS keys_present,
           coalesce(quantity > 0 AND unit_price > 0 AND revenue > 0, false) AS amounts_positive,
           coalesce(sale_date BETWEEN DATE '2020-01-01' AND DATE '2025-06-30', false) AS date_in_window,
           list_count(ids) < list_count([invoice_no, stock_code, customer_id]) AS malformed_id,
           coalesce(length(description) <= 255 AND length(product_category) <= 100
                    AND quantity >= 1 AND quantity < 2147483648
                    AND cents[1] BETWEEN 0.01 AND 99999999.99 AND cents[2] BETWEEN 0 AND 99999999.99
                    AND cents[3] BETWEEN 0.01 AND 99999999.99
                    AND length(replace('SHIP_' || region || '_' || country, 'ß', 'SS')) <= 50
                    AND length(replace('PAY_' || payment_mode || '_' || country, 'ß', 'SS')) <= 50
                    AND (sale_hour IS NOT NULL OR order_type IS DISTINCT FROM 'Online'), false) AS within_limits
    FROM derived
)
SELECT *, keys_present AND amounts_positive AND date_in_window AND NOT malformed_id AND within_limits AS loadable
FROM judged
