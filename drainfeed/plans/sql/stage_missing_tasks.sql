-- uses: stuck_inspections, staged_tasks
WITH waiting AS (
    SELECT project_sid, count(*) AS waiting_rows FROM stuck_inspections
    WHERE reason = 'NOT_STAGED' AND regexp_full_match(project_sid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    GROUP BY project_sid
), known AS (
    SELECT project_sid, 'STAGING' AS origin, staging_id AS recency, if(status = 'SENT', 'UPDATED', feed_status) AS feed_status,
           wotasktitle, plndstrtdate_dttm, plndcompdate_dttm
    FROM staged_tasks
    UNION ALL
    SELECT project_sid, 'TASK', workordertaskoi, 'NEW', wotasktitle, NULL, NULL
    FROM work_tasks JOIN waiting ON lower(replace(task_uuid, '-', '')) = replace(project_sid, '-', '')
)
SELECT w.project_sid, waiting_rows, coalesce(k.origin, 'NONE') AS origin, replace(k.project_sid, '-', '') AS task_uuid,
       feed_status, wotasktitle, plndstrtdate_dttm, plndcompdate_dttm
FROM waiting w LEFT JOIN known k ON k.project_sid = w.project_sid
QUALIFY row_number() OVER (PARTITION BY w.project_sid ORDER BY k.origin, recency DESC) = 1
