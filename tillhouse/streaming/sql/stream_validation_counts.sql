WITH days AS (
    SELECT received_at::DATE AS received_date, count(*) AS total_lines,
           count(*) FILTER (NOT keys_present) AS missing_key,
           count(*) FILTER (NOT amounts_positive) AS non_positive_amount,
           count(*) FILTER (NOT date_in_window) AS date_out_of_window, count(*) FILTER (NOT loadable) AS not_loadable
    FROM {{judged_lines}}
    GROUP BY ALL
)
SELECT received_date, rule_name, total_lines, failed_lines,
       round(100000 * failed_lines // total_lines * 0.001, 2)::DECIMAL(5, 2) AS failure_rate
FROM days UNPIVOT (failed_lines FOR rule_name IN (missing_key, non_positive_amount, date_out_of_window, not_loadable))
