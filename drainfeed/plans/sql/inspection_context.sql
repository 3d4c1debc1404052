WITH kinds AS (
    SELECT *, 'MACP' AS inspection_type FROM facilities WHERE facilitytype IN (1, 2) OR facilitytype = 10 AND unknfactype IN (2, 3)
    UNION ALL SELECT *, 'PACP' FROM facilities WHERE facilitytype = 8 OR facilitytype = 10 AND unknfactype BETWEEN 4 AND 8
    UNION ALL SELECT *, 'LACP' FROM facilities WHERE facilitytype = 4 OR facilitytype = 10 AND unknfactype IN (6, 7)
)
SELECT workhistoryoi, inspection_type, workordertaskoi, site_oi,
       concat(wonumber, '.', tasknumber) AS work_orders_number,
       nullif(wotasktitle, '') AS work_order_task_title, nullif(assetnumber, '') AS asset_number,
       nullif(task_uuid, '') AS work_order_task_uuid, nullif(work_order_uuid, '') AS work_order_uuid,
       nullif(dr_uuid, '') AS dr_uuid, facilityoi, nullif(facilityid, '') AS facility_id,
       facilitytype AS facility_type, unknfactype AS unknown_type, createdate_dttm, lastupdate_dttm
FROM (SELECT DISTINCT * FROM work_history)
JOIN work_tasks ON workordertaskoi = wotask_oi
JOIN kinds ON facilityoi = facility_oi
LEFT JOIN work_orders ON workordersoi = workorder_oi
