WITH files AS (
    SELECT file_name, header, header_id, list(row_text ORDER BY row_id) AS content,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_record AND len(fields) < len(header)) AS short_records,
           count(*) FILTER (is_record AND len(fields) > len(header)) AS long_records
    FROM {{split_rows}}
    GROUP BY ALL
)
SELECT file_name, record_count, short_records, long_records,
       coalesce(array_to_string(list_sort(list_filter([
           'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'UnitPrice', 'CustomerID', 'Country', 'ProductCategory',
           'Region', 'Year', 'Month', 'Day', 'Hour', 'OrderType', 'PaymentMode', 'Discount', 'Revenue'
       ], lambda name: NOT list_contains(header, name))), ','), '') AS missing_columns,
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY header_id), file_name) AS copy_of,
       file_name LIKE '%.csv' AND missing_columns = '' AND record_count > 0 AS ready
FROM files
