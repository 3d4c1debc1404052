-- uses: last_replies
SELECT inspectionid, project_sid,
       CASE WHEN NOT success THEN 'REFUSED' WHEN reply_id IS NOT NULL THEN 'FAULT' ELSE 'NO_REPLY' END AS finding,
       reply_id, http_status, error_text
FROM inspection_feed LEFT JOIN last_replies ON endpoint = 'INSPECTION' AND sid = inspectionid
WHERE upper(trim(feed_status, ' ')) = 'SENT' AND NOT coalesce(success, false)
