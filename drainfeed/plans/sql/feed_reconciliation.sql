-- uses: feed_source_rows
SELECT coalesce(s.inspectionid, f.inspectionid) AS inspectionid,
       CASE WHEN f.inspectionid IS NULL THEN 'MISSING'
            WHEN s.inspectionid IS NULL THEN 'ORPHAN'
            WHEN s.project_sid IS DISTINCT FROM f.project_sid THEN 'PROJECT'
            WHEN s.inspection_type IS DISTINCT FROM f.inspection_type THEN 'KIND'
            WHEN s.facilityoi IS DISTINCT FROM f.facilityoi THEN 'FACILITY'
            WHEN s.lastupdate_dttm IS DISTINCT FROM f.lastupdate_dttm THEN 'OUTDATED'
       END AS finding,
       s.project_sid AS source_project_sid, f.project_sid AS feed_project_sid,
       s.inspection_type AS source_type, f.inspection_type AS feed_type, f.feed_status
FROM feed_source_rows s FULL JOIN inspection_feed f ON f.inspectionid = s.inspectionid
WHERE finding IS NOT NULL
