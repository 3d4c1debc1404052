-- uses: ship_projects, staged_tasks, inspection_outcomes
WITH attempted AS (
    SELECT inspectionid, trim(f.project_sid, E' \t\r\n') AS sent_sid, outcome, message
    FROM inspection_feed f JOIN inspection_outcomes USING (inspectionid)
    WHERE upper(trim(f.feed_status, ' ')) = 'NEW' AND inspection_type <> ''
      AND upper(replace(trim(f.project_sid, ' '), '-', '')) IN (
          SELECT task_key FROM staged_tasks JOIN ship_projects p USING (staging_id) WHERE upper(trim(p.feed_status, ' ')) = 'SENT')
      AND trim(f.project_sid, E' \t\r\n') IN (SELECT p.project_sid FROM ship_projects p WHERE p.outcome = 'SENT')
)
SELECT DISTINCT 'PROJECT' AS item_kind, project_sid AS sid, project_sid, outcome, NULL::VARCHAR AS message,
       (SELECT count(*) FROM attempted WHERE sent_sid = project_sid) AS inspection_count
FROM ship_projects WHERE outcome IN ('SENT', 'ERROR')
UNION ALL
SELECT 'INSPECTION', inspectionid, sent_sid, outcome, message, NULL FROM attempted
