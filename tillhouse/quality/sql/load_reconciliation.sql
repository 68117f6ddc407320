WITH outcomes AS (
    SELECT line_id,
           CASE WHEN row_number() OVER (PARTITION BY sale_id ORDER BY batch_no DESC, line_id DESC) > 1 THEN 'superseded'
                WHEN sale_id IN (SELECT sale_id FROM fact_sales) THEN 'updated' ELSE 'inserted' END AS fate
    FROM {{sale_lines}}
)
SELECT batch_no, coalesce(fate, 'quarantined') AS outcome, count(*) AS line_count,
       coalesce(sum(try_cast(cents[3] AS DECIMAL(10, 2))), 0)::DECIMAL(20, 2) AS revenue
FROM {{judged_lines}} LEFT JOIN outcomes USING (line_id)
GROUP BY ALL
