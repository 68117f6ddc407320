SELECT (row_number() OVER (ORDER BY total_revenue DESC, country))::INT AS revenue_rank, country, total_revenue
FROM (
    SELECT country, coalesce(sum(revenue), 0) AS total_revenue
    FROM {{cleaned_lines}} WHERE country IS NOT NULL GROUP BY country
)
QUALIFY revenue_rank <= 10
