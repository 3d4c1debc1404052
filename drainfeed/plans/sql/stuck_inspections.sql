-- uses: staged_tasks
SELECT inspectionid, project_sid,
       CASE WHEN coalesce(inspection_type, '') = '' THEN 'NO_TYPE'
            WHEN trim(inspection_type, ' ') NOT IN ('MACP', 'PACP', 'LACP') THEN 'UNKNOWN_TYPE'
            WHEN statuses IS NULL THEN 'NOT_STAGED'
            WHEN NOT regexp_full_match(trim(project_sid, ' '), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'ID_SPELLING'
            WHEN list_has_any(statuses, ['NEW', 'UPDATED']) THEN 'DUE'
            WHEN list_contains(statuses, 'SENT') THEN 'TASK_NOT_POLLED'
            ELSE 'TASK_HELD'
       END AS reason,
       (DATE '2026-01-01' - coalesce(lastupdate_dttm, createdate_dttm)::DATE)::INT AS waiting_days
FROM inspection_feed
LEFT JOIN (SELECT task_key, list(status) AS statuses FROM staged_tasks GROUP BY ALL) ON task_key = upper(replace(trim(project_sid, ' '), '-', ''))
WHERE upper(trim(feed_status, ' ')) = 'NEW'
