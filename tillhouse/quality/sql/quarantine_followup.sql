WITH judged AS {{judged_lines}}
SELECT reject.line_id, reject.batch_no,
       CASE WHEN reject.ids[1] IS NULL OR reject.ids[2] IS NULL THEN 'untraceable'
            WHEN count(repair.line_id) > 0 THEN 'repaired' ELSE 'open' END AS status,
       min(repair.line_id) AS repaired_by, arg_min(repair.batch_no, repair.line_id) AS repaired_in
FROM judged AS reject
LEFT JOIN (FROM judged WHERE loadable) AS repair
    ON repair.ids[1] = reject.ids[1] AND repair.ids[2] = reject.ids[2] AND repair.line_id > reject.line_id
WHERE NOT reject.loadable
GROUP BY reject.line_id, reject.batch_no, reject.ids
