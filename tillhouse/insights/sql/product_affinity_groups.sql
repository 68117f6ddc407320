WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (SELECT DISTINCT order_id, product_id FROM fact_sales)
), links AS (
    SELECT one.product_id, other.product_id AS partner
    FROM members AS one JOIN members AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
    GROUP BY one.product_id, other.product_id, one.order_count, other.order_count
    HAVING count(*) >= 3 AND 20 * count(*) >= one.order_count + other.order_count - count(*)
), reached (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM members
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_id) WHERE origin < partner
), grouped AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_id = grouped.product_id) AS link_count
FROM grouped
