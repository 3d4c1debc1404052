-- uses: staged_tasks
SELECT inspection_type, pip_type, project_sid, inspectionid, workorder, project, po_number, additional_information AS additional_info,
       pipe_segment_reference, lateral_segment_reference, manhole_number, material, pipe_use, cover_shape, upstream_mh,
       downstream_mh, facility_type, facility_id, facilityoi, shape, access_type, mh_use, wall_material, bench_material,
       channel_material, wall_bysize, wall_depth, elevation, frame_material, height, up_elevation, up_grade_to_invert,
       down_elevation, down_grade_to_invert, street, 'Exampleton' AS city, total_length, year_constructed, pipe_size,
       drainage_area, feed_status
FROM inspection_feed
WHERE upper(trim(feed_status, ' ')) = 'NEW' AND inspection_type <> ''
  AND upper(replace(trim(project_sid, ' '), '-', '')) IN (SELECT task_key FROM staged_tasks WHERE status = 'SENT')
