SELECT sale_id, count(*) AS row_count, count(DISTINCT (order_id, product_id, sale_date)) AS distinct_sales,
       count(*) FILTER (sale_id <> md5(order_id || '_' || product_id || '_' || sale_date)[:16]) AS mismatched_rows
FROM (
    SELECT sale_id, order_id, product_id, sale_date FROM fact_sales
    UNION ALL SELECT sale_id, order_id, product_id, sale_date FROM staged_facts
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY sale_id
HAVING distinct_sales > 1 OR mismatched_rows > 0
