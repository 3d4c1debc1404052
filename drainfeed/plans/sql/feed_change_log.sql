-- uses: feed_source_rows
WITH cells AS (
    SELECT inspectionid, project_sid, coalesce(upper(trim(f.feed_status, ' ')) = 'SENT', false) AS resent,
           to_json(s) AS fresh, to_json(f) AS kept, unnest(json_keys(to_json(f))) AS name
    FROM feed_source_rows s JOIN inspection_feed f USING (inspectionid, project_sid)
), compared AS (
    SELECT *, name NOT IN ('inspection_type', 'feed_status') AND (fresh ->> name) IS DISTINCT FROM (kept ->> name) AS differs FROM cells
)
SELECT inspectionid, project_sid, coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS changed_columns,
       (count(*) FILTER (differs AND (fresh ->> name) IS NULL))::INT AS erased_count, resent
FROM compared GROUP BY ALL
