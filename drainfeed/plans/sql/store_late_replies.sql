-- uses: staged_tasks, last_replies
WITH verdicts AS (
    SELECT *, CASE WHEN success THEN 'ACCEPTED' WHEN NOT success THEN 'REFUSED' ELSE 'FAULT' END AS cause FROM last_replies
), requeued AS (
    SELECT inspectionid, project_sid, feed_status, cause, reply_id, error_text
    FROM inspection_feed JOIN verdicts ON endpoint = 'INSPECTION' AND sid = inspectionid
    WHERE upper(trim(feed_status, ' ')) = 'SENT' AND cause <> 'ACCEPTED'
)
SELECT 'INSPECTION' AS item_kind, inspectionid AS item_id, feed_status AS old_status, 'NEW' AS new_status, cause, reply_id, error_text
FROM requeued
UNION ALL
SELECT 'PROJECT', staging_id::VARCHAR, feed_status, 'UPDATED', coalesce(cause, 'INSPECTION'), reply_id, error_text
FROM staged_tasks LEFT JOIN verdicts ON endpoint = 'PROJECT' AND sid = project_sid AND cause <> 'ACCEPTED'
WHERE status = 'SENT' AND (cause IS NOT NULL OR project_sid IN (SELECT project_sid FROM requeued))
UNION ALL
SELECT DISTINCT 'CHANGE', changeid::VARCHAR, call_status, if(success, 'SUCCESS', 'FAILED'), cause, reply_id, error_text
FROM wr_changes JOIN verdicts USING (changeid)
WHERE endpoint = 'CHANGE' AND upper(trim(call_status, ' ')) = if(success, 'FAILED', 'SUCCESS')
