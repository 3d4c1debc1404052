WITH cells AS (
    SELECT trim(inspection_type, ' ') AS kind, coalesce(nullif(upper(trim(drainage_area, ' ')), ''), 'UNKNOWN') AS area,
           to_json(f) AS record,
           unnest(string_split(CASE trim(inspection_type, ' ')
               WHEN 'MACP' THEN 'street manhole_number access_type mh_use wall_material wall_depth'
               WHEN 'PACP' THEN 'street pipe_segment_reference upstream_mh downstream_mh material pipe_use height total_length year_constructed'
               WHEN 'LACP' THEN 'street lateral_segment_reference material pipe_use pipe_size total_length'
           END, ' ')) AS field_name
    FROM inspection_feed f
)
SELECT kind, area, field_name, count(*) AS row_count,
       count(*) FILTER (coalesce(trim(record ->> field_name, ' '), '') = '') AS empty_rows, empty_rows / row_count AS empty_share
FROM cells GROUP BY kind, area, field_name
