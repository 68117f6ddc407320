SELECT unnest(['before', 'failed']) AS stage,
       (SELECT count(*) FROM dim_customers) AS customer_count, (SELECT count(*) FROM dim_products) AS product_count,
       count(*) AS sale_count, coalesce(sum(quantity_ordered), 0)::BIGINT AS total_units,
       coalesce(sum(total_sale_amount), 0)::DECIMAL(20, 2) AS total_revenue
FROM fact_sales
UNION ALL
SELECT unnest(['restarted', 'replayed']),
       (SELECT count(*) FROM {{upsert_customers}}), (SELECT count(*) FROM {{upsert_products}}),
       count(*), coalesce(sum(coalesce(offered.quantity_ordered, held.quantity_ordered)), 0)::BIGINT,
       coalesce(sum(coalesce(offered.total_sale_amount, held.total_sale_amount)), 0)::DECIMAL(20, 2)
FROM fact_sales AS held FULL JOIN {{build_fact_sales}} AS offered USING (sale_id)
