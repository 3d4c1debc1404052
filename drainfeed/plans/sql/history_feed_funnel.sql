-- uses: inspection_context
WITH records AS (
    SELECT DISTINCT *, nullif(lower(replace(dr_uuid[:100], '-', '')), '') AS inspectionid FROM work_history
), staged AS (
    SELECT h.*,
           CASE WHEN workordertaskoi IS NULL THEN 'NO_TASK'
                WHEN facilityoi IS NULL THEN 'NO_FACILITY'
                WHEN workhistoryoi NOT IN (SELECT workhistoryoi FROM inspection_context) THEN 'NO_KIND'
                WHEN workordersoi IS NULL THEN 'NO_WORK_ORDER'
                WHEN site_oi IS DISTINCT FROM 58 THEN 'OTHER_SITE'
                WHEN inspectionid IS NULL OR coalesce(replace(task_uuid[:100], '-', ''), '') = '' THEN 'NO_UUID'
           END AS dropped
    FROM records h
    LEFT JOIN work_tasks ON workordertaskoi = wotask_oi
    LEFT JOIN work_orders ON workordersoi = workorder_oi
    LEFT JOIN facilities ON facilityoi = facility_oi
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dropped, inspectionid ORDER BY lastupdate_dttm DESC NULLS LAST, workhistoryoi DESC) AS place
    FROM staged
)
SELECT coalesce(strftime(createdate_dttm, '%Y-%m'), 'unknown') AS created_month,
       coalesce(dropped, if(place = 1, 'FED', 'SUPERSEDED')) AS stage, count(*) AS record_count
FROM ranked GROUP BY ALL
