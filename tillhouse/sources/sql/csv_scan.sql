WITH records AS (
    SELECT row_id, file_name, header, len(fields) > len(header) AS malformed, if(malformed, [], cells) AS texts
    FROM {{split_rows}}
    WHERE is_record AND file_name LIKE '%.csv'
), parsed AS (
    SELECT *, list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM records
)
SELECT row_id, file_name, malformed,
       texts[list_position(header, 'InvoiceNo')] AS invoice_no,
       texts[list_position(header, 'StockCode')] AS stock_code,
       texts[list_position(header, 'Description')] AS description,
       numbers[list_position(header, 'Quantity')] AS quantity,
       texts[list_position(header, 'InvoiceDate')] AS invoice_date,
       numbers[list_position(header, 'UnitPrice')] AS unit_price,
       texts[list_position(header, 'CustomerID')] AS customer_id,
       texts[list_position(header, 'Country')] AS country,
       texts[list_position(header, 'ProductCategory')] AS product_category,
       texts[list_position(header, 'Region')] AS region,
       try_cast(trunc(numbers[list_position(header, 'Year')]) AS INT) AS sale_year,
       try_cast(trunc(numbers[list_position(header, 'Month')]) AS INT) AS sale_month,
       try_cast(trunc(numbers[list_position(header, 'Day')]) AS INT) AS sale_day,
       try_cast(trunc(numbers[list_position(header, 'Hour')]) AS INT) AS sale_hour,
       texts[list_position(header, 'Weekday')] AS weekday,
       texts[list_position(header, 'OrderType')] AS order_type,
       texts[list_position(header, 'PaymentMode')] AS payment_mode,
       numbers[list_position(header, 'Discount')] AS discount,
       numbers[list_position(header, 'Revenue')] AS revenue,
       texts[list_position(header, 'ReturnFlag')] AS return_flag
FROM parsed
