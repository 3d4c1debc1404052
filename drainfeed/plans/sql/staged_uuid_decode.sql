WITH trimmed AS (
    SELECT staging_id, regexp_replace(task_uuid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM task_staging
), formed AS (
    SELECT *,
           CASE WHEN coalesce(t, '') = '' THEN 'MISSING'
                WHEN regexp_full_match(t, '[0-9a-fA-F]{32}') THEN 'HEX'
                WHEN regexp_full_match(t, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'HYPHENATED'
                WHEN regexp_full_match(t, '[A-Za-z0-9+/]{22}(==)?') THEN 'BASE64'
                WHEN regexp_full_match(t, '[A-Za-z0-9+/]+') AND length(t) % 4 <> 1 THEN 'PASSED'
                WHEN regexp_full_match(t, '[A-Za-z0-9+/]+==?') AND length(t) % 4 = 0 THEN 'PASSED'
                ELSE 'INVALID'
           END AS uuid_form
    FROM trimmed
), digits AS (
    SELECT *,
           lower(coalesce(hex(from_base64(CASE WHEN uuid_form = 'BASE64' THEN left(t, 22) || 'AA' END)), replace(t, '-', ''))) AS h
    FROM formed
)
SELECT staging_id, uuid_form,
       CASE WHEN uuid_form IN ('HEX', 'HYPHENATED', 'BASE64') THEN concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32])
            WHEN uuid_form = 'PASSED' THEN t
       END AS project_sid
FROM digits
