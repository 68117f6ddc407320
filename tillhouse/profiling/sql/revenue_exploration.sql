WITH cleaned AS {{cleaned_lines}}
SELECT 'total' AS section, 'all' AS label, count(*) AS line_count,
       coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS mean_revenue
FROM cleaned
UNION ALL
SELECT section, label, count(*), coalesce(sum(revenue), 0), avg(revenue)
FROM (UNPIVOT cleaned ON product_category, country, payment_mode, return_flag INTO NAME section VALUE label)
GROUP BY section, label
