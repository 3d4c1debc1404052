SELECT DISTINCT changeid, requestid, changed_milestone_type, concat(requestid, '-', changed_milestone_type) AS title,
       timezone('America/Denver', timezone('UTC', COLUMNS('.*_(dt|date)$'))) AS "\0"
FROM wr_changes WHERE coalesce(trim(call_status, ' '), '') = ''
