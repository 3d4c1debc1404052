-- uses: staged_tasks
SELECT *, exact_rows = caseless_rows AND caseless_rows = normalized_rows AND normalized_rows = decoded_rows AS rules_agree
FROM (
    SELECT staging_id,
           (SELECT count(*) FROM inspection_feed f WHERE replace(f.project_sid, '-', '') = nullif(task_uuid, '')) AS exact_rows,
           (SELECT count(*) FROM inspection_feed f WHERE upper(replace(f.project_sid, '-', '')) = upper(nullif(task_uuid, ''))) AS caseless_rows,
           (SELECT count(*) FROM inspection_feed f WHERE upper(replace(trim(f.project_sid, ' '), '-', '')) = task_key) AS normalized_rows,
           (SELECT count(*) FROM inspection_feed f WHERE trim(f.project_sid, E' \t\r\n') = s.project_sid) AS decoded_rows
    FROM staged_tasks s
)
