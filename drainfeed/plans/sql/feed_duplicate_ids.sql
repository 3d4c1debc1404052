SELECT upper(replace(trim(inspectionid, ' '), '-', '')) AS match_key, count(*) AS row_count,
       string_agg(inspectionid, ',' ORDER BY inspectionid) AS spellings,
       count(DISTINCT nullif(upper(replace(trim(project_sid, ' '), '-', '')), '')) AS project_count,
       count(*) FILTER (upper(trim(feed_status, ' ')) = 'SENT') AS sent_rows
FROM inspection_feed GROUP BY match_key HAVING count(*) > 1 AND match_key <> ''
