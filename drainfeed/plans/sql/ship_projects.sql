-- uses: staged_tasks, last_replies
SELECT staging_id, project_sid,
       CASE WHEN NOT polled THEN 'SKIPPED'
            WHEN project_sid IS NULL THEN 'REJECTED'
            WHEN reply_id IS NULL OR success THEN 'SENT'
            ELSE 'ERROR'
       END AS outcome,
       if(outcome = 'SENT', 'SENT', feed_status) AS feed_status
FROM staged_tasks LEFT JOIN last_replies ON endpoint = 'PROJECT' AND sid = project_sid
