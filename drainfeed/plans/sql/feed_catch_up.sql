-- uses: feed_source_rows
SELECT s.inspectionid, s.project_sid, if(s.project_sid = f.project_sid, f.inspection_type, s.inspection_type) AS inspection_type,
       s.lastupdate_dttm,
       CASE WHEN f.inspectionid IS NULL THEN 'INSERTED' WHEN s.project_sid = f.project_sid THEN 'UPDATED' ELSE 'CONFLICT' END AS merge_action
FROM feed_source_rows s LEFT JOIN inspection_feed f ON f.inspectionid = s.inspectionid
WHERE f.inspectionid IS NULL OR s.lastupdate_dttm > coalesce(f.lastupdate_dttm, '-infinity')
   OR s.lastupdate_dttm IS NOT DISTINCT FROM f.lastupdate_dttm
      AND (s.facilityoi IS DISTINCT FROM f.facilityoi OR s.createdate_dttm IS DISTINCT FROM f.createdate_dttm)
