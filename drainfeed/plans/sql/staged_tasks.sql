-- The staging rows with their project id, their id's comparison form and their normalized status.
-- uses: staged_uuid_decode
SELECT *, nullif(upper(replace(trim(task_uuid, ' '), '-', '')), '') AS task_key, upper(trim(feed_status, ' ')) AS status,
       coalesce(status IN ('NEW', 'UPDATED'), false) AS polled
FROM task_staging JOIN staged_uuid_decode USING (staging_id)
