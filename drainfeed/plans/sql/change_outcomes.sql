-- The distinct changes, each with its last reply and what sending it would store.
-- uses: last_replies
SELECT c.*, coalesce(trim(call_status, ' '), '') = '' AS pending, concat(requestid, '-', changed_milestone_type) AS title,
       reply_id, http_status, success, error_text, if(success, 'SUCCESS', 'FAILED') AS new_status,
       CASE success WHEN true THEN 'NA' WHEN false THEN error_text ELSE 'Fault received from service invocation' END AS new_error
FROM (SELECT DISTINCT * FROM wr_changes) c LEFT JOIN last_replies r ON endpoint = 'CHANGE' AND r.changeid = c.changeid
