WITH records AS (
    SELECT structure_kind AS detail_kind, structureid AS detail_id, to_json(s) AS record FROM access_structures s
    UNION ALL SELECT 'SERVICE', connectionid, to_json(c) FROM service_connections c
)
SELECT detail_kind, detail_id, count(*) AS record_count, count(DISTINCT record) AS variant_count,
       (SELECT count(DISTINCT workhistoryoi) FROM work_history JOIN facilities ON facilityoi = facility_oi
        WHERE facilityid = detail_id) AS history_rows
FROM records WHERE detail_id <> ''
GROUP BY detail_kind, detail_id HAVING count(*) > 1
