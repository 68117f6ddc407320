SELECT line_id, sale_date, ids[1] AS order_id, ids[2] AS product_id, ids[3] AS customer_id,
       keys_present, amounts_positive, date_in_window,
       keys_present AND amounts_positive AND date_in_window AS valid, loadable
FROM {{judged_lines}}
