-- The first poll, which finds nothing edited.
-- uses: ship_projects, ship_run, project_requests
SELECT staging_id, p.project_sid, false AS edited, p.outcome, feed_status, date_due, inspection_count
FROM ship_projects p
LEFT JOIN project_requests r ON r.project_sid = p.project_sid
LEFT JOIN ship_run l ON item_kind = 'PROJECT' AND l.sid = p.project_sid
