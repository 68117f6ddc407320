SELECT date_actual, epoch(date_actual)::BIGINT AS epoch,
       if(day(date_actual) BETWEEN 11 AND 13, 'th', coalesce(['st', 'nd', 'rd'][day(date_actual) % 10], 'th'))
           AS day_suffix,
       isodow(date_actual)::INT AS day_of_week, dayname(date_actual) AS day_name, day(date_actual)::INT AS day_of_month,
       dayofyear(date_actual)::INT AS day_of_year, week(date_actual)::INT AS week_of_year,
       month(date_actual)::INT AS month_actual, monthname(date_actual) AS month_name,
       quarter(date_actual)::INT AS quarter_actual, year(date_actual)::INT AS year_actual
FROM (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS date_actual
    FROM {{sale_lines}}
)
