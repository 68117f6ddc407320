SELECT DISTINCT ON (payment_id) payment_id, payment_method, card_provider, billing_country
FROM (SELECT DISTINCT ON (payment_method, billing_country) * FROM {{payment_lines}} ORDER BY line_id)
ORDER BY line_id DESC
