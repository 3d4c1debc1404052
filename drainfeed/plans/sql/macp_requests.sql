-- uses: inspection_requests
SELECT inspectionid, project_sid, inspection_type, pip_type, upstream_mh, downstream_mh, pipe_segment_reference,
       lateral_segment_reference, manhole_number, pipe_use, cover_shape, additional_info, facility_type, facility_id, facilityoi,
       shape, access_type, mh_use, material, wall_material, bench_material, channel_material, wall_bysize, wall_depth, elevation,
       height, up_elevation, up_grade_to_invert, down_elevation, down_grade_to_invert, street, city, total_length,
       year_constructed, pipe_size, drainage_area, feed_status, workorder, project, po_number, field_count, request
FROM inspection_requests WHERE kind = 'MACP'
