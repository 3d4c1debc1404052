-- uses: inspection_requests
SELECT inspectionid, project_sid, workorder, project, po_number, additional_info, pipe_segment_reference, total_length,
       year_constructed, pipe_use, material, upstream_mh, downstream_mh, shape, drainage_area, street, city, height,
       up_elevation, up_grade_to_invert, down_elevation, down_grade_to_invert, field_count, request
FROM inspection_requests WHERE kind = 'PACP'
