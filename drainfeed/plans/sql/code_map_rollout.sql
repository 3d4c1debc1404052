-- uses: unmapped_code_suggestions, lookup_entries, feed_source_rows
WITH corrected AS MATERIALIZED (
    SELECT map_name, source_value, target_code FROM code_maps
    UNION ALL
    SELECT map_name, lookup_key, suggested_code FROM unmapped_code_suggestions ANTI JOIN lookup_entries USING (map_name, lookup_key)
    WHERE suggested_code IS NOT NULL
), recoded AS (
    WITH code_maps AS (FROM corrected) SELECT * FROM ({{feed_source_rows}})
), cells AS (
    SELECT o.inspectionid, f.feed_status,
           unnest(['material', 'shape', 'cover_shape', 'wall_material', 'bench_material', 'channel_material']) AS column_name,
           unnest([o.material, o.shape, o.cover_shape, o.wall_material, o.bench_material, o.channel_material]) AS old_value,
           unnest([n.material, n.shape, n.cover_shape, n.wall_material, n.bench_material, n.channel_material]) AS new_value,
           unnest([f.material, f.shape, f.cover_shape, f.wall_material, f.bench_material, f.channel_material]) AS stored_value
    FROM feed_source_rows o
    JOIN recoded n ON n.inspectionid = o.inspectionid
    JOIN inspection_feed f ON f.inspectionid = o.inspectionid AND f.project_sid = o.project_sid AND f.facilityoi = o.facilityoi
)
SELECT inspectionid, column_name, old_value, new_value, stored_value, stored_value IS DISTINCT FROM new_value AS changed,
       if(bool_or(stored_value IS DISTINCT FROM new_value) OVER (PARTITION BY inspectionid), 'NEW', feed_status) AS feed_status
FROM cells WHERE old_value IS DISTINCT FROM new_value
