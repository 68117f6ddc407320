WITH rounded AS (
    SELECT *, list_transform([unit_price, coalesce(discount_amount, 0), coalesce(total_tax, 0), total_sale_amount],
        lambda amount: try_cast(round(try_cast(amount::VARCHAR AS DECIMAL(38, 22)), 2) AS DECIMAL(10, 2))) AS cents
    FROM {{finite_staged_facts}}
), typed AS (
    SELECT * EXCLUDE (cents) REPLACE (
        cents[1] AS unit_price, cents[2] AS discount_amount, cents[3] AS total_tax, cents[4] AS total_sale_amount,
        coalesce(shipping_delay_days, 0) AS shipping_delay_days)
    FROM rounded
)
SELECT *, coalesce(length(sale_id) <= 50 AND length(customer_id) <= 50 AND length(product_id) <= 50
                   AND length(shipping_id) <= 50 AND length(payment_id) <= 50 AND length(order_id) <= 50
                   AND sale_date IS NOT NULL AND quantity_ordered > 0 AND unit_price > 0 AND discount_amount >= 0
                   AND total_tax >= 0 AND total_sale_amount > 0 AND shipping_delay_days >= 0, false) AS conforms
FROM typed
