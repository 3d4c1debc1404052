-- uses: feed_source_rows
SELECT * FROM inspection_feed ANTI JOIN feed_source_rows USING (inspectionid, project_sid)
UNION ALL
SELECT s.* REPLACE (f.inspection_type AS inspection_type) FROM feed_source_rows s JOIN inspection_feed f USING (inspectionid, project_sid)
UNION ALL
SELECT * FROM feed_source_rows ANTI JOIN inspection_feed USING (inspectionid)
