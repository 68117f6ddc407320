SELECT line_id, revenue, quantity * unit_price - discount AS calculated_revenue,
       revenue - calculated_revenue AS difference,
       if(abs(revenue - quantity * unit_price) <= 0.01, 'discount_not_subtracted', 'other') AS cause
FROM {{finite_lines}}
WHERE abs(difference) > 0.01
