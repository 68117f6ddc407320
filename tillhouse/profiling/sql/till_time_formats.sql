-- A format fits if writing the parsed time out again gives the same text.
WITH guesses AS (
    SELECT *, [
        {'name': 'yyyy-MM-dd HH:mm:ss', 'time': try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
         'text': strftime(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')},
        {'name': 'dd/MM/yyyy HH:mm', 'time': try_strptime(invoice_date, '%d/%m/%Y %H:%M'),
         'text': strftime(try_strptime(invoice_date, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M')},
        {'name': 'MM/dd/yyyy HH:mm', 'time': try_strptime(invoice_date, '%m/%d/%Y %H:%M'),
         'text': strftime(try_strptime(invoice_date, '%m/%d/%Y %H:%M'), '%m/%d/%Y %H:%M')},
        {'name': 'yyyy-MM-dd', 'time': try_strptime(invoice_date, '%Y-%m-%d'),
         'text': strftime(try_strptime(invoice_date, '%Y-%m-%d'), '%Y-%m-%d')}
    ] AS tried
    FROM {{judged_lines}}
), fitted AS (
    SELECT *, list_filter(tried, lambda one: one.text = invoice_date AND year(one.time) BETWEEN 1000 AND 9999)[1] AS fit
    FROM guesses
)
SELECT batch_no, coalesce(fit.name, if(invoice_date IS NULL, 'missing', 'unparsed')) AS time_format,
       count(*) AS line_count, count(DISTINCT fit.time) AS distinct_times,
       count(*) FILTER (fit.time::DATE = sale_date) AS agreeing_lines,
       min(fit.time) AS earliest_time, max(fit.time) AS latest_time
FROM fitted
GROUP BY 1, 2
