SELECT batch_no, count(*) AS total_lines,
       count(*) FILTER (NOT keys_present) AS failed_keys,
       count(*) FILTER (NOT amounts_positive) AS failed_amounts,
       count(*) FILTER (NOT date_in_window) AS failed_dates,
       count(*) FILTER (keys_present AND amounts_positive AND date_in_window AND NOT loadable) AS failed_other,
       count(*) FILTER (loadable) AS retained_lines,
       count(*) FILTER (NOT loadable) AS quarantined_lines,
       round(100000 * retained_lines // total_lines * 0.001, 2)::DECIMAL(5, 2) AS success_rate
FROM {{judged_lines}}
GROUP BY batch_no
