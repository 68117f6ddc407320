"""Accuracy metrics for estimates and predictions, using ground truth computed by DuckDB from the same tables."""

from tests.support import connect_duckdb
from tillhouse.duckdb_sql import expand_sql_template


def score(result_df, data_dir, sql):
    """Register a job's output as the table ``result``, run ``sql`` and return its single row as a dict."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result_df.toArrow())
        (values,) = connection.execute(expand_sql_template(sql)).fetchall()
        return dict(zip((name for name, *_ in connection.description), values))


# Append to a CTE named "outcomes" with columns (chance, happened). Tied probabilities get their average rank.
_ROC_AUC_SQL = """
SELECT (sum(mean_rank) FILTER (happened) - count_if(happened) * (count_if(happened) + 1) / 2)
           / (count_if(happened) * count_if(NOT happened)) AS auc,
       avg(chance) - avg(happened::INT) AS bias, count(*) AS examples
FROM (
    SELECT *, rank() OVER (ORDER BY chance) + (count(*) OVER (PARTITION BY chance) - 1) / 2 AS mean_rank FROM outcomes
)
"""

RETURN_PREDICTION_SQL = """
WITH outcomes AS (
    SELECT return_probability AS chance, return_flag = 'Yes' AS happened
    FROM result JOIN invoice_lines USING (line_id) WHERE return_flag IN ('Yes', 'No')
)""" + _ROC_AUC_SQL

REPEAT_PURCHASE_SQL = """
WITH outcomes AS (
    SELECT repeat_probability AS chance,
           customer_id IN (SELECT customer_id FROM fact_sales WHERE sale_date BETWEEN '2023-10-01' AND '2023-12-31')
               AS happened
    FROM result
)""" + _ROC_AUC_SQL

FORECAST_SQL = """
WITH daily AS (
    SELECT category, sale_date, sum(total_sale_amount) AS revenue
    FROM fact_sales JOIN dim_products USING (product_id) GROUP BY ALL
), placed AS (
    SELECT *, (SELECT max(sale_date) - 34 FROM daily) AS last_week FROM result
)
SELECT sum(abs(forecast_revenue - actual_revenue)) / sum(abs(coalesce(naive.revenue, 0) - actual_revenue))
           AS error_against_last_week,
       bool_and(actual_revenue = coalesce(truth.revenue, 0)) AS actuals_match
FROM placed
LEFT JOIN daily AS naive
    ON naive.category = placed.category AND naive.sale_date = last_week + ((forecast_date - last_week) % 7)::INT
LEFT JOIN daily AS truth ON truth.category = placed.category AND truth.sale_date = forecast_date
"""

SEGMENTS_SQL = """
WITH points AS (
    SELECT segment, unnest([1, 2, 3]) AS axis,
           unnest([ln(1 + recency_days), ln(1 + order_count), ln(1 + greatest(total_spend, 0))]) AS x
    FROM result
), spread AS (
    SELECT segment, pow(x - avg(x) OVER (PARTITION BY axis, segment), 2) / var_pop(x) OVER (PARTITION BY axis) AS share
    FROM points
)
SELECT avg(share) AS unexplained, list_sort(list(DISTINCT segment)) AS segments FROM spread
"""

RECOMMENDATIONS_SQL = """
WITH owned AS (
    SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE sale_date <= '2023-09-30'
), later AS (
    SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE sale_date > '2023-09-30'
), best_sellers AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place FROM owned GROUP BY product_id
), yardstick AS (
    SELECT customer_id, product_id
    FROM (SELECT customer_id, unnest(range(1, count(*) + 11)) AS place FROM owned GROUP BY customer_id)
    JOIN best_sellers USING (place) ANTI JOIN owned USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place) <= 10
)
SELECT (SELECT count(*) FROM result JOIN later USING (customer_id, product_id))
           / (SELECT count(*) FROM yardstick JOIN later USING (customer_id, product_id)) AS hits_against_best_sellers,
       (SELECT count(*) FROM result JOIN owned USING (customer_id, product_id)) AS already_owned,
       (SELECT count(DISTINCT (customer_id, product_id)) FROM result) - (SELECT count(*) FROM yardstick) AS surplus
"""

QUANTILES_SQL = """
WITH cells AS (
    UNPIVOT {{finite_lines}} ON quantity, unit_price, discount, revenue INTO NAME column_name VALUE number
), estimates AS (
    SELECT *, unnest([0.25, 0.5, 0.75, 0.99]) AS share, unnest([q25, q50, q75, q99]) AS estimate FROM result
), placed AS (
    SELECT share, value_count, count(*) AS n,
           count_if(number < estimate) + 1 AS lowest, count_if(number <= estimate) AS highest
    FROM estimates JOIN cells USING (batch_no, column_name)
    GROUP BY batch_no, column_name, share, value_count
)
SELECT count(*) AS checked,
       count_if(value_count <> n OR highest < lowest
                OR greatest(lowest - share * n, share * n - highest) > 0.001 * n + 1) AS wrong
FROM placed
"""

HEAVY_HITTERS_SQL = """
WITH ids AS (
    SELECT unnest(['invoice_no', 'stock_code', 'customer_id']) AS column_name, unnest(ids) AS canonical_id
    FROM {{judged_lines}}
), truth AS (
    SELECT *, count(*) AS lines, sum(count(*)) OVER (PARTITION BY column_name) AS n
    FROM ids WHERE canonical_id IS NOT NULL GROUP BY column_name, canonical_id
)
SELECT count(approx_lines) AS checked,
       count_if(if(approx_lines IS NULL, 100 * lines >= n,
                   lines IS NULL OR 200 * lines < n OR total_values <> n OR abs(approx_lines - lines) > 0.002 * n + 1))
           AS wrong
FROM truth FULL JOIN result USING (column_name, canonical_id)
"""

GEOGRAPHIC_COUNTS_SQL = """
SELECT count(*) AS checked,
       count_if((truth.total_revenue = result.total_revenue
                 AND abs(approx_customers - active_customers) <= greatest(2, 0.05 * active_customers)
                 AND abs(approx_orders - total_orders) <= greatest(2, 0.05 * total_orders)
                 AND least(approx_customers, approx_orders) >= 1) IS NOT TRUE) AS wrong
FROM {{geographic_performance}} AS truth FULL JOIN result USING (country, region)
"""

ROLLING_CUSTOMERS_SQL = """
WITH estimates AS (
    SELECT activity_date, unnest([7, 30, 365]) AS width, unnest([approx_7d, approx_30d, approx_365d]) AS estimate
    FROM result FULL JOIN (SELECT sale_date AS activity_date FROM {{daily_sales_trend}}) USING (activity_date)
), compared AS (
    SELECT estimate, count(DISTINCT customer_id) AS truth
    FROM estimates LEFT JOIN (SELECT DISTINCT customer_id, sale_date FROM fact_sales)
        ON sale_date > activity_date - width AND sale_date <= activity_date
    GROUP BY activity_date, width, estimate
)
SELECT count(*) AS checked,
       count_if((abs(estimate - truth) <= if(truth = 0, 0, greatest(2, 0.05 * truth))) IS NOT TRUE)
           + abs(count(*) - 3 * (SELECT count(*) FROM {{daily_sales_trend}})) AS wrong
FROM compared
"""
