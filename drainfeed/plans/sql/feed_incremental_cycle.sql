-- uses: feed_catch_up, task_status_flip, staged_tasks, last_replies
WITH merged AS (
    SELECT inspectionid, project_sid, inspection_type, merge_action AS cause FROM feed_catch_up WHERE merge_action <> 'CONFLICT'
), waiting AS (
    SELECT *, trim(project_sid, E' \t\r\n') AS sent_sid, upper(replace(trim(project_sid, ' '), '-', '')) AS feed_key,
           trim(regexp_replace(inspection_type, '[ \t\r\n]+', ' ', 'g'), ' ') AS kind
    FROM (SELECT * FROM merged
          UNION ALL
          SELECT inspectionid, project_sid, inspection_type, 'WAITING' FROM inspection_feed ANTI JOIN merged USING (inspectionid)
          WHERE upper(trim(feed_status, ' ')) = 'NEW')
    WHERE inspection_type <> ''
), flagged AS (
    SELECT project_sid, task_key, polled, upper(trim(f.feed_status, ' ')) AS flagged_status
    FROM staged_tasks JOIN task_status_flip f USING (staging_id)
), due AS (
    SELECT project_sid, task_key, polled, flagged_status, if(reply_id IS NULL OR success, 'SENT', 'ERROR') AS outcome
    FROM flagged LEFT JOIN last_replies ON endpoint = 'PROJECT' AND sid = project_sid
    WHERE project_sid IS NOT NULL
      AND (flagged_status IN ('NEW', 'UPDATED') OR flagged_status = 'SENT' AND project_sid IN (
               SELECT sent_sid FROM waiting WHERE feed_key IN (SELECT task_key FROM flagged WHERE flagged_status = 'SENT')))
), attempted AS (
    SELECT inspectionid, sent_sid, cause,
           CASE WHEN kind NOT IN ('LACP', 'MACP', 'PACP') THEN 'Unknown inspectionType: ' || kind
                WHEN reply_id IS NULL OR success THEN 'OK'
                ELSE concat('PutVideos failed: http=', http_status, '; fault=', error_text[:1000])
           END AS message
    FROM waiting LEFT JOIN last_replies ON endpoint = 'INSPECTION' AND sid = inspectionid
    WHERE sent_sid IN (SELECT project_sid FROM due WHERE outcome = 'SENT')
      AND feed_key IN (SELECT task_key FROM due WHERE outcome = 'SENT' UNION SELECT task_key FROM flagged WHERE flagged_status = 'SENT')
)
SELECT 'PROJECT' AS item_kind, project_sid AS sid, project_sid, outcome, NULL::VARCHAR AS message,
       (SELECT count(*) FROM attempted WHERE sent_sid = project_sid) AS inspection_count,
       CASE WHEN bool_or(polled) THEN 'WAITING' WHEN bool_or(flagged_status <> 'SENT') THEN 'FLAGGED' ELSE 'REQUEUED' END AS cause
FROM due GROUP BY project_sid, outcome
UNION ALL
SELECT 'INSPECTION', inspectionid, sent_sid, if(message = 'OK', 'SENT', 'ERROR'), message, NULL, cause FROM attempted
