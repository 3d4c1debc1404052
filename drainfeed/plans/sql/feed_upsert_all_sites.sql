-- uses: feed_candidates, canonical_ids
WITH changes AS (
    SELECT c.* EXCLUDE (site_oi, preference) REPLACE (nullif(canonical, '') AS work_order_uuid)
    FROM feed_candidates c LEFT JOIN canonical_ids ON id = work_order_uuid
    WHERE preference = 1
)
SELECT * FROM inspection_feed ANTI JOIN changes USING (inspectionid, project_sid)
UNION ALL
SELECT c.* REPLACE (f.inspection_type AS inspection_type) FROM changes c JOIN inspection_feed f USING (inspectionid, project_sid)
UNION ALL
SELECT * FROM changes ANTI JOIN inspection_feed USING (inspectionid)
