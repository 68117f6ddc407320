-- Grows each order's frequent sets by every later product of that order, and keeps the frequent ones.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales
), everything AS (
    SELECT count(DISTINCT order_id) AS order_total FROM fact_sales
), occurrences AS (
    SELECT order_id, [product_id] AS products FROM members
    UNION ALL
    SELECT order_id, grown
    FROM (
        SELECT order_id, list_append(products, product_id) AS grown
        FROM occurrences JOIN members USING (order_id) WHERE product_id > products[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (FROM everything) / 10000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS order_count,
       count(*) / (FROM everything) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
