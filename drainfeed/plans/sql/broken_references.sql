-- uses: history_records
WITH refs AS (
    SELECT 'history_task' AS link_name, wotask_oi::VARCHAR AS target, wotask_oi IN (SELECT workordertaskoi FROM work_tasks) AS found
    FROM history_records
    UNION ALL SELECT 'history_facility', facility_oi::VARCHAR, facility_oi IN (SELECT facilityoi FROM facilities) FROM history_records
    UNION ALL SELECT 'task_order', workorder_oi::VARCHAR, workorder_oi IN (SELECT workordersoi FROM work_orders) FROM work_tasks
    UNION ALL SELECT 'facility_pipe', pipe_oi::VARCHAR, pipe_oi IN (SELECT pipeoi FROM drain_pipes) FROM facilities WHERE facilitytype = 8
    UNION ALL SELECT 'facility_manhole', nullif(facilityid, ''),
                     facilityid IN (SELECT structureid FROM access_structures WHERE structure_kind = 'MANHOLE')
              FROM facilities WHERE facilitytype = 1
    UNION ALL SELECT 'facility_catchbasin', nullif(facilityid, ''),
                     facilityid IN (SELECT structureid FROM access_structures WHERE structure_kind = 'CATCHBASIN')
              FROM facilities WHERE facilitytype = 2
    UNION ALL SELECT 'facility_service', nullif(facilityid, ''), facilityid IN (SELECT connectionid FROM service_connections)
              FROM facilities WHERE facilitytype = 4
)
SELECT l.link_name, count(r.link_name) AS checked_rows, count(r.link_name) - count(target) AS null_rows,
       count(target) FILTER (found IS NOT TRUE) AS dangling_rows, count(DISTINCT target) FILTER (found IS NOT TRUE) AS dangling_values
FROM unnest(['history_task', 'history_facility', 'task_order', 'facility_pipe', 'facility_manhole', 'facility_catchbasin',
             'facility_service']) l(link_name)
LEFT JOIN refs r ON r.link_name = l.link_name
GROUP BY l.link_name
