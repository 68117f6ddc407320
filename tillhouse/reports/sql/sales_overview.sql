-- DuckDB divides decimals as doubles. Cutting off after a third place in integers, then rounding, is exact.
SELECT count(DISTINCT order_id) AS total_orders, sum(quantity_ordered)::BIGINT AS total_units_sold,
       sum(total_sale_amount)::DECIMAL(20, 2) AS gross_revenue,
       sum(discount_amount)::DECIMAL(20, 2) AS total_discounts_given,
       (gross_revenue - total_discounts_given)::DECIMAL(20, 2) AS net_revenue,
       round((gross_revenue * 1000)::BIGINT // nullif(count(*), 0) * 0.001, 2)::DECIMAL(20, 2)
           AS average_order_value_aov
FROM fact_sales
