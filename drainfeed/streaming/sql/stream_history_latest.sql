-- uses: history_records
SELECT inspectionid, workhistoryoi, wotask_oi, facility_oi, lastupdate_dttm, count(*) OVER (PARTITION BY inspectionid) AS version_count
FROM history_records WHERE inspectionid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inspectionid ORDER BY lastupdate_dttm DESC NULLS LAST, workhistoryoi DESC) = 1
