SELECT report, row_count, coalesce(total, 0)::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 'sales_overview' AS report, count(*) AS row_count, sum(gross_revenue) AS total FROM {{sales_overview}}
    UNION ALL SELECT 'category_brand_performance', count(*), sum(total_revenue) FROM {{category_brand_performance}}
    UNION ALL SELECT 'geographic_performance', count(*), sum(total_revenue) FROM {{geographic_performance}}
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_customer_count)::BIGINT FROM {{cohort_retention}}
    UNION ALL SELECT 'shipping_performance', count(*), sum(total_shipments)::BIGINT FROM {{shipping_performance}}
    UNION ALL SELECT 'payment_performance', count(*), sum(transaction_revenue) FROM {{payment_performance}}
)
