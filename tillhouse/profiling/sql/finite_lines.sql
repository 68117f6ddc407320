-- The raw lines with null in place of NaN and the infinities.
SELECT * REPLACE (
    if(isfinite(quantity), quantity, NULL) AS quantity, if(isfinite(unit_price), unit_price, NULL) AS unit_price,
    if(isfinite(discount), discount, NULL) AS discount, if(isfinite(revenue), revenue, NULL) AS revenue)
FROM invoice_lines
