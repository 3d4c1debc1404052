WITH records AS (
    SELECT 'work_history' AS table_name, to_json(t) AS record FROM work_history t
    UNION ALL SELECT 'work_tasks', to_json(t) FROM work_tasks t
    UNION ALL SELECT 'work_orders', to_json(t) FROM work_orders t
    UNION ALL SELECT 'facilities', to_json(t) FROM facilities t
    UNION ALL SELECT 'access_structures', to_json(t) FROM access_structures t
    UNION ALL SELECT 'drain_pipes', to_json(t) FROM drain_pipes t
    UNION ALL SELECT 'service_connections', to_json(t) FROM service_connections t
    UNION ALL SELECT 'code_maps', to_json(t) FROM code_maps t
    UNION ALL SELECT 'task_staging', to_json(t) FROM task_staging t
    UNION ALL SELECT 'inspection_feed', to_json(t) FROM inspection_feed t
    UNION ALL SELECT 'wr_changes', to_json(t) FROM wr_changes t
    UNION ALL SELECT 'service_replies', to_json(t) FROM service_replies t
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS cell, if(data_type = 'VARCHAR', cell, NULL) AS content
    FROM records RIGHT JOIN information_schema.columns USING (table_name)
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(cell) AS null_count,
       count(*) FILTER (trim(content, ' ') = '') AS blank_count, max(strlen(content)) AS max_bytes
FROM cells GROUP BY ALL
