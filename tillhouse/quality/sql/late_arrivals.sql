WITH cutoffs AS (
    SELECT batch_no, (SELECT max(received_at)::DATE FROM invoice_lines WHERE batch_no < batches.batch_no) AS cutoff
    FROM (SELECT DISTINCT batch_no FROM invoice_lines) AS batches
)
SELECT batch_no, count(*) AS loadable_lines, count(*) FILTER (sale_date < cutoff) AS late_lines,
       median(received_at::DATE - sale_date) AS median_age_days,
       max(received_at::DATE - sale_date)::INT AS max_age_days,
       count(DISTINCT date_trunc('month', sale_date)) AS months_touched, min(sale_date) AS oldest_sale_date
FROM {{sale_lines}} JOIN cutoffs USING (batch_no)
GROUP BY batch_no
