SELECT payment_method, card_provider, count(*) AS transaction_count,
       sum(total_sale_amount)::DECIMAL(20, 2) AS transaction_revenue,
       round((transaction_revenue * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(20, 2) AS avg_transaction_value
FROM fact_sales JOIN dim_payments USING (payment_id)
GROUP BY payment_method, card_provider
