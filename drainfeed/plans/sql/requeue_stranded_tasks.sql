-- uses: staged_tasks
SELECT staging_id, task_uuid, count(*) AS waiting_inspections
FROM staged_tasks s
JOIN inspection_feed f ON trim(f.project_sid, E' \t\r\n') = s.project_sid AND upper(replace(trim(f.project_sid, ' '), '-', '')) = task_key
WHERE status = 'SENT' AND upper(trim(f.feed_status, ' ')) = 'NEW' AND trim(inspection_type, E' \t\r\n') IN ('MACP', 'PACP', 'LACP')
GROUP BY ALL
