-- How the call for each feed row ends if it is attempted.
-- uses: last_replies
SELECT inspectionid, project_sid, trim(regexp_replace(inspection_type, '[ \t\r\n]+', ' ', 'g'), ' ') AS kind,
       if(kind IN ('LACP', 'MACP', 'PACP') AND (reply_id IS NULL OR success), 'SENT', 'ERROR') AS outcome,
       CASE WHEN outcome = 'SENT' THEN 'OK'
            WHEN kind NOT IN ('LACP', 'MACP', 'PACP') THEN 'Unknown inspectionType: ' || kind
            ELSE concat('PutVideos failed: http=', http_status, '; fault=', error_text[:1000])
       END AS message,
       if(outcome = 'SENT', 'SENT', feed_status) AS feed_status
FROM inspection_feed LEFT JOIN last_replies ON endpoint = 'INSPECTION' AND sid = inspectionid
