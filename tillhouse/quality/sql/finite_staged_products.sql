-- The staged products with null in place of NaN and the infinities, and 0.0 in place of -0.0.
SELECT * REPLACE (if(isfinite(original_price), if(original_price = 0, 0, original_price), NULL) AS original_price)
FROM staged_products
