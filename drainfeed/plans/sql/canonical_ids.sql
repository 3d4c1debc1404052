-- Every uuid text in the tables, whole and cut to the view's width, with its canonical spelling.
WITH spelled AS (
    SELECT dr_uuid AS id FROM work_history
    UNION SELECT task_uuid FROM work_tasks
    UNION SELECT work_order_uuid FROM work_orders
    UNION SELECT unnest([inspectionid, project_sid]) FROM inspection_feed
), bare AS (
    SELECT id, lower(replace(id, '-', '')) AS b FROM (SELECT id FROM spelled UNION SELECT left(id, 100) FROM spelled)
)
SELECT id, CASE WHEN length(b) = 32 THEN concat_ws('-', b[1:8], b[9:12], b[13:16], b[17:20], b[21:32]) ELSE b END AS canonical
FROM bare
