-- Every stored and staged row, once for each column constraint that it breaks.
WITH declared (declared_as, place, column_name, required, max_length, is_money, lowest, highest) AS (VALUES
    ('dim_customers', 1, 'customer_id', true, 50, false, NULL, NULL),
    ('dim_customers', 2, 'first_name', true, 100, false, NULL, NULL),
    ('dim_customers', 3, 'last_name', true, 100, false, NULL, NULL),
    ('dim_customers', 4, 'email', true, 150, false, NULL, NULL),
    ('dim_customers', 5, 'phone', false, 50, false, NULL, NULL),
    ('dim_customers', 6, 'country', true, 100, false, NULL, NULL),
    ('dim_customers', 7, 'region', true, 50, false, NULL, NULL),
    ('dim_products', 1, 'product_id', true, 50, false, NULL, NULL),
    ('dim_products', 2, 'product_name', true, 255, false, NULL, NULL),
    ('dim_products', 3, 'category', true, 100, false, NULL, NULL),
    ('dim_products', 4, 'brand', true, 100, false, NULL, NULL),
    ('dim_products', 5, 'original_price', true, NULL, true, 0, NULL),
    ('dim_products', 6, 'inventory_stock', true, NULL, false, 0, NULL),
    ('dim_shipping', 1, 'shipping_id', true, 50, false, NULL, NULL),
    ('dim_shipping', 2, 'shipping_carrier', true, 100, false, NULL, NULL),
    ('dim_shipping', 3, 'shipping_service_level', true, 50, false, NULL, NULL),
    ('dim_shipping', 4, 'warehouse_location', true, 100, false, NULL, NULL),
    ('dim_payments', 1, 'payment_id', true, 50, false, NULL, NULL),
    ('dim_payments', 2, 'payment_method', true, 50, false, NULL, NULL),
    ('dim_payments', 3, 'card_provider', false, 50, false, NULL, NULL),
    ('dim_payments', 4, 'billing_country', true, 100, false, NULL, NULL),
    ('dim_dates', 1, 'date_actual', true, NULL, false, NULL, NULL),
    ('dim_dates', 2, 'epoch', true, NULL, false, NULL, NULL),
    ('dim_dates', 3, 'day_suffix', true, 5, false, NULL, NULL),
    ('dim_dates', 4, 'day_of_week', true, NULL, false, 1, 7),
    ('dim_dates', 5, 'day_name', true, 20, false, NULL, NULL),
    ('dim_dates', 6, 'day_of_month', true, NULL, false, 1, 31),
    ('dim_dates', 7, 'day_of_year', true, NULL, false, 1, 366),
    ('dim_dates', 8, 'week_of_year', true, NULL, false, 1, 53),
    ('dim_dates', 9, 'month_actual', true, NULL, false, 1, 12),
    ('dim_dates', 10, 'month_name', true, 20, false, NULL, NULL),
    ('dim_dates', 11, 'quarter_actual', true, NULL, false, 1, 4),
    ('dim_dates', 12, 'year_actual', true, NULL, false, 2020, NULL),
    ('fact_sales', 1, 'sale_id', true, 50, false, NULL, NULL),
    ('fact_sales', 2, 'customer_id', true, 50, false, NULL, NULL),
    ('fact_sales', 3, 'product_id', true, 50, false, NULL, NULL),
    ('fact_sales', 4, 'shipping_id', true, 50, false, NULL, NULL),
    ('fact_sales', 5, 'payment_id', true, 50, false, NULL, NULL),
    ('fact_sales', 6, 'sale_date', true, NULL, false, NULL, NULL),
    ('fact_sales', 7, 'order_id', true, 50, false, NULL, NULL),
    ('fact_sales', 8, 'quantity_ordered', true, NULL, false, 1, NULL),
    ('fact_sales', 9, 'unit_price', true, NULL, true, 0.01, NULL),
    ('fact_sales', 10, 'discount_amount', true, NULL, true, 0, NULL),
    ('fact_sales', 11, 'total_tax', true, NULL, true, 0, NULL),
    ('fact_sales', 12, 'total_sale_amount', true, NULL, true, 0.01, NULL),
    ('fact_sales', 13, 'shipping_delay_days', true, NULL, false, 0, NULL)
), examined AS (
    -- A number too large to convert is replaced by one of the same sign that is merely out of range.
    SELECT *, cells[place] AS cell,
           coalesce(round(try_cast(cell AS DECIMAL(38, 22)), 2), sign(try_cast(cell AS DOUBLE)) * 1000000000) AS number
    FROM {{rows_as_text}} JOIN declared USING (declared_as)
)
SELECT table_name, cells, column_name, unnest(list_filter([
           if(required AND cell IS NULL, 'not_null', NULL),
           if(length(cell) > max_length, 'length', NULL),
           if(is_money AND abs(number) > 99999999.99, 'range', NULL),
           if(number < lowest OR number > highest, 'check', NULL)], lambda name: name IS NOT NULL)) AS rule_name
FROM examined
