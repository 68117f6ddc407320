-- The sales as merging only the other batches leaves them, beside those of merging all.
WITH remaining AS (
    SELECT sale_id, first(customer_id ORDER BY batch_no NULLS FIRST, line_id) AS customer_id,
           last(quantity_ordered ORDER BY batch_no NULLS FIRST, line_id) AS quantity_ordered,
           last(total_sale_amount ORDER BY batch_no NULLS FIRST, line_id) AS total_sale_amount
    FROM (FROM fact_sales UNION ALL BY NAME FROM {{sale_lines}} WHERE batch_no NOT IN (4, 6))
    GROUP BY sale_id
)
SELECT sale_id, remaining.* EXCLUDE (sale_id), merged.total_sale_amount AS amount_before,
       CASE WHEN remaining.customer_id IS NULL THEN 'removed'
            WHEN (remaining.customer_id, remaining.quantity_ordered, remaining.total_sale_amount)
                 = (merged.customer_id, merged.quantity_ordered, merged.total_sale_amount) THEN 'unchanged'
            ELSE 'restored' END AS outcome
FROM {{upsert_sales}} AS merged LEFT JOIN remaining USING (sale_id)
WHERE sale_id IN (SELECT sale_id FROM {{sale_lines}} WHERE batch_no IN (4, 6))
