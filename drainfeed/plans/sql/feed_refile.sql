-- uses: feed_reconciliation, feed_source_rows
WITH judged AS (
    SELECT r.*,
           CASE WHEN f.lastupdate_dttm > coalesce(s.lastupdate_dttm, '-infinity') THEN 'HELD'
                WHEN finding = 'KIND' THEN 'RETYPED'
                WHEN upper(replace(trim(s.project_sid, ' '), '-', '')) = upper(replace(trim(f.project_sid, ' '), '-', '')) THEN 'RESPELT'
                ELSE 'MOVED'
           END AS action
    FROM feed_reconciliation r JOIN feed_source_rows s USING (inspectionid) JOIN inspection_feed f USING (inspectionid)
    WHERE finding IN ('PROJECT', 'KIND')
)
SELECT inspectionid, action, feed_project_sid AS old_project_sid, feed_type AS old_type, j.feed_status AS old_status,
       if(action = 'HELD', feed_project_sid, source_project_sid) AS project_sid,
       if(action = 'HELD', feed_type, source_type) AS inspection_type, if(action = 'HELD', j.feed_status, 'NEW') AS feed_status,
       (SELECT count(*) FROM task_staging WHERE action <> 'HELD' AND upper(task_uuid) = upper(replace(source_project_sid, '-', ''))) AS staged_rows
FROM judged j
