-- uses: inspection_requests
SELECT inspectionid, project_sid, workorder, po_number, project, additional_info, lateral_segment_reference, total_length,
       pipe_size, pipe_use, material, street, city, drainage_area, field_count, request
FROM inspection_requests WHERE kind = 'LACP'
