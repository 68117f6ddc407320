WITH compared AS (
    SELECT merged.sale_date, stored.total_sale_amount AS was, merged.total_sale_amount AS becomes
    FROM {{upsert_sales}} AS merged LEFT JOIN fact_sales AS stored USING (sale_id)
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month, coalesce(sum(was), 0)::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (was IS NULL) AS inserted_sales,
       sum(if(was IS NULL, becomes, 0))::DECIMAL(20, 2) AS inserted_revenue,
       count(*) FILTER (becomes <> was) AS corrected_sales,
       coalesce(sum(becomes - was), 0)::DECIMAL(20, 2) AS correction_revenue,
       sum(becomes)::DECIMAL(20, 2) AS revenue_after
FROM compared
GROUP BY ALL
