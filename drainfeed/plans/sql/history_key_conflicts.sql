-- uses: history_records
SELECT inspectionid, count(*) AS record_count, min(workhistoryoi) AS first_workhistoryoi, max(workhistoryoi) AS last_workhistoryoi,
       count(DISTINCT wotask_oi) AS task_count, count(DISTINCT facility_oi) AS facility_count,
       CASE WHEN task_count > 1 THEN 'TASK' WHEN facility_count > 1 THEN 'FACILITY' ELSE 'VERSION' END AS conflict_kind
FROM history_records WHERE inspectionid IS NOT NULL
GROUP BY inspectionid HAVING count(*) > 1
