SELECT date_trunc('month', sale_date)::DATE AS sale_month, count(*) AS sale_count,
       sum(total_tax)::DECIMAL(20, 2) AS stored_tax, count(*) FILTER (abs(gap) > 0.005) AS stale_sales,
       sum(if(abs(gap) > 0.005, gap, 0))::DECIMAL(24, 4) AS tax_gap
FROM (SELECT *, total_sale_amount * 0.05 - total_tax AS gap FROM fact_sales)
GROUP BY ALL
