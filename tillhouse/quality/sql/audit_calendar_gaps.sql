WITH days AS (
    SELECT unnest(generate_series(min(date_actual), max(date_actual), INTERVAL 1 DAY))::DATE AS date_actual
    FROM dim_dates
), absent AS (
    SELECT date_actual, date_actual - (row_number() OVER (ORDER BY date_actual))::INT AS run
    FROM days ANTI JOIN dim_dates USING (date_actual)
), runs AS (
    SELECT min(date_actual) AS gap_start, max(date_actual) AS gap_end, count(*)::INT AS missing_days
    FROM absent GROUP BY run
)
SELECT *, (SELECT count(*) FROM fact_sales WHERE sale_date BETWEEN gap_start AND gap_end) AS stored_rows,
       (SELECT count(*) FROM staged_facts WHERE sale_date BETWEEN gap_start AND gap_end) AS staged_rows
FROM runs
