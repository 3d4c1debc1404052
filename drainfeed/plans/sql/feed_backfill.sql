-- uses: feed_source_rows, feed_byte_overflow
SELECT coalesce(strftime(createdate_dttm, '%Y-%m'), 'unknown') AS created_month, inspection_type,
       count(*) FILTER (NOT rejected) AS loaded_rows, count(*) FILTER (rejected) AS rejected_rows,
       count(DISTINCT project_sid) FILTER (NOT rejected) AS projects
FROM (SELECT *, inspectionid IN (SELECT inspectionid FROM feed_byte_overflow) AS rejected FROM feed_source_rows)
GROUP BY ALL
