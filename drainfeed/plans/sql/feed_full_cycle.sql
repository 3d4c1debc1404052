-- uses: feed_source_rows, feed_upsert, task_status_flip, staged_tasks, last_replies
WITH staged AS (
    SELECT project_sid, task_key, upper(trim(f.feed_status, ' ')) AS flagged_status,
           flagged_status IN ('NEW', 'UPDATED') AND project_sid IS NOT NULL AND (reply_id IS NULL OR success) AS sent_now
    FROM staged_tasks JOIN task_status_flip f USING (staging_id)
    LEFT JOIN last_replies ON endpoint = 'PROJECT' AND sid = project_sid
), attempted AS (
    SELECT inspectionid,
           if(trim(inspection_type, E' \t\r\n') IN ('LACP', 'MACP', 'PACP') AND (reply_id IS NULL OR success), 'SENT', 'ERROR') AS outcome
    FROM feed_upsert f LEFT JOIN last_replies ON endpoint = 'INSPECTION' AND sid = inspectionid
    WHERE upper(trim(feed_status, ' ')) = 'NEW' AND inspection_type <> ''
      AND upper(replace(trim(f.project_sid, ' '), '-', '')) IN (SELECT task_key FROM staged WHERE sent_now OR flagged_status = 'SENT')
      AND trim(f.project_sid, E' \t\r\n') IN (SELECT project_sid FROM staged WHERE sent_now)
)
SELECT f.inspectionid, f.project_sid, f.inspection_type,
       CASE WHEN earlier.inspectionid IS NULL THEN 'INSERTED' WHEN s.project_sid = f.project_sid THEN 'UPDATED' ELSE 'KEPT' END AS merge_action,
       outcome, if(outcome = 'SENT', 'SENT', f.feed_status) AS feed_status
FROM feed_upsert f
LEFT JOIN inspection_feed earlier ON earlier.inspectionid = f.inspectionid
LEFT JOIN feed_source_rows s ON s.inspectionid = f.inspectionid
LEFT JOIN attempted a ON a.inspectionid = f.inspectionid
