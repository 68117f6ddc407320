SELECT DISTINCT ON (payment_id) payment_id, payment_method, card_provider, billing_country
FROM (
    FROM dim_payments
    UNION ALL BY NAME
    (SELECT DISTINCT ON (batch_no, payment_method, billing_country) * FROM {{payment_lines}} ORDER BY line_id)
)
ORDER BY batch_no DESC NULLS LAST, line_id DESC
