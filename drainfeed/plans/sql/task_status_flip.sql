-- uses: feed_source_rows
WITH inserted AS (SELECT * FROM feed_source_rows ANTI JOIN inspection_feed USING (inspectionid))
SELECT staging_id, task_uuid, s.feed_status AS old_status, if(hit, 'UPDATED', s.feed_status) AS feed_status,
       hit AND s.feed_status IS DISTINCT FROM 'UPDATED' AS flipped
FROM (SELECT *, EXISTS (FROM inserted WHERE upper(replace(project_sid, '-', '')) = upper(task_uuid)) AS hit FROM task_staging) s
