SELECT requestid, count(*) AS change_count,
       last(changeid ORDER BY created_dt NULLS FIRST, changeid) AS last_changeid, max(created_dt) AS last_change_at,
       last(reached ORDER BY created_dt NULLS FIRST, changeid) FILTER (reached <> '') AS milestone,
       last(changed_milestone_date ORDER BY created_dt NULLS FIRST, changeid) FILTER (reached <> '') AS milestone_date
FROM (SELECT DISTINCT *, upper(trim(changed_milestone_type, ' ')) AS reached FROM wr_changes WHERE requestid <> '')
GROUP BY requestid
