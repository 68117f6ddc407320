WITH spans AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM {{sale_lines}} GROUP BY batch_no)
SELECT * FROM dim_dates
UNION ALL
SELECT * FROM {{build_dim_dates}}
WHERE date_actual NOT IN (SELECT date_actual FROM dim_dates)
  AND EXISTS (FROM spans WHERE date_actual BETWEEN first_day AND last_day)
