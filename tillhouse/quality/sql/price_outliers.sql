WITH RECURSIVE passes AS (
    SELECT line_id, product_id, unit_price, 0 AS pass, false AS removed FROM {{sale_lines}}
    UNION ALL
    SELECT line_id, product_id, unit_price, pass + 1,
           (n * cents - total) * (n * cents - total) > 9 * (n * squares - total * total)
               AND 4 * abs(n * cents - total) > total
    FROM (
        SELECT *, count(*) FILTER (NOT removed) OVER product AS n,
               sum(cents) FILTER (NOT removed) OVER product AS total,
               sum(cents * cents) FILTER (NOT removed) OVER product AS squares,
               bool_or(removed) OVER product AS unsettled
        FROM (SELECT *, (unit_price * 100)::HUGEINT AS cents FROM passes)
        WINDOW product AS (PARTITION BY product_id)
    )
    WHERE NOT removed AND (pass = 0 OR unsettled)
), usual AS (
    SELECT product_id, avg(unit_price) AS usual_price
    FROM passes
    WHERE pass = 0 AND line_id NOT IN (SELECT line_id FROM passes WHERE removed)
    GROUP BY product_id
)
SELECT line_id, product_id, unit_price, pass AS removed_in_round, usual_price
FROM passes JOIN usual USING (product_id)
WHERE removed
