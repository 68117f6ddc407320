-- The staged facts with null in place of NaN and the infinities, and 0.0 in place of -0.0.
SELECT * REPLACE (
    if(isfinite(unit_price), if(unit_price = 0, 0, unit_price), NULL) AS unit_price,
    if(isfinite(discount_amount), if(discount_amount = 0, 0, discount_amount), NULL) AS discount_amount,
    if(isfinite(total_tax), if(total_tax = 0, 0, total_tax), NULL) AS total_tax,
    if(isfinite(total_sale_amount), if(total_sale_amount = 0, 0, total_sale_amount), NULL) AS total_sale_amount)
FROM staged_facts
