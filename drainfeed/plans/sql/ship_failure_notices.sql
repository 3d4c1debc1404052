-- uses: ship_projects, last_replies
SELECT project_sid, staged_rows, reply_id, http_status, coalesce(error_text[:2000], '') AS fault,
       'Project ' || project_sid || E' could not be created.\nFault: ' || fault AS body
FROM (SELECT project_sid, count(*) AS staged_rows FROM ship_projects WHERE outcome = 'ERROR' GROUP BY ALL)
JOIN last_replies ON endpoint = 'PROJECT' AND sid = project_sid
