-- uses: feed_source_rows
WITH limits AS (
    SELECT byte_limit, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES (5, 'inspection_type'),
                 (15, 'workorder pipe_segment_reference lateral_segment_reference manhole_number upstream_mh downstream_mh'),
                 (20, 'cover_shape shape wall_material bench_material channel_material'),
                 (36, 'inspectionid project_sid work_order_uuid'),
                 (50, 'po_number pipe_use access_type mh_use feed_status'),
                 (100, 'frame_material pipe_size'),
                 (200, 'material facility_id pip_type drainage_area'),
                 (400, 'street'),
                 (503, 'project')) l(byte_limit, names)
), cells AS (
    FROM (SELECT inspectionid AS id, COLUMNS(*)::VARCHAR FROM feed_source_rows)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id AS inspectionid, column_name, byte_limit, strlen(cell)::INT AS byte_count, length(cell)::INT AS char_count
FROM cells JOIN limits USING (column_name)
WHERE strlen(cell) > byte_limit
