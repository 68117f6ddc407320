WITH sound AS (
    SELECT declared_as, cells[1] AS id FROM {{rows_as_text}}
    ANTI JOIN (FROM {{broken_constraints}} WHERE table_name LIKE 'staged%') USING (table_name, cells)
), accepted AS (
    FROM {{conform_staged_facts}}
    WHERE conforms
      AND customer_id IN (SELECT id FROM sound WHERE declared_as = 'dim_customers')
      AND product_id IN (SELECT id FROM sound WHERE declared_as = 'dim_products')
      AND shipping_id IN (SELECT shipping_id FROM dim_shipping)
      AND payment_id IN (SELECT payment_id FROM dim_payments)
      AND sale_date IN (SELECT date_actual FROM dim_dates)
)
SELECT sale_id, first(customer_id ORDER BY row_id NULLS FIRST) AS customer_id,
       first(product_id ORDER BY row_id NULLS FIRST) AS product_id,
       last(quantity_ordered ORDER BY row_id NULLS FIRST) AS quantity_ordered,
       first(discount_amount ORDER BY row_id NULLS FIRST) AS discount_amount,
       last(total_sale_amount ORDER BY row_id NULLS FIRST) AS total_sale_amount,
       CASE count(row_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM (FROM fact_sales UNION ALL BY NAME FROM accepted)
GROUP BY sale_id
