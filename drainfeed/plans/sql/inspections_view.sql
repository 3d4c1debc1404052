-- uses: inspection_context, inspections_macp, inspections_pacp, inspections_lacp, clean_text_tags_first
SELECT work_orders_number[:100] AS work_orders_number, work_order_task_title[:400] AS work_order_task_title,
       asset_number[:200] AS asset_number, clean_text AS additional_information, facilityoi,
       facility_id[:200] AS facility_id, facility_type, facilityoi AS facility_oi, workhistoryoi,
       createdate_dttm, lastupdate_dttm, inspection_type, pip_type, pipe_use, material[:200] AS material,
       shape[:20] AS shape, access_type, manhole_number[:200] AS manhole_number, mh_use, cover_shape[:20] AS cover_shape,
       wall_material[:20] AS wall_material, bench_material[:20] AS bench_material, channel_material[:20] AS channel_material,
       wall_bysize, wall_depth, elevation, frame_material[:100] AS frame_material,
       pipe_segment_reference[:200] AS pipe_segment_reference, lateral_segment_reference[:200] AS lateral_segment_reference,
       upstream_mh[:200] AS upstream_mh, downstream_mh[:200] AS downstream_mh,
       work_order_task_uuid[:100] AS work_order_task_uuid, work_order_uuid[:100] AS work_order_uuid, dr_uuid[:100] AS dr_uuid,
       unknown_type, height, up_elevation, up_grade_to_invert, down_elevation, down_grade_to_invert, street[:400] AS street,
       total_length, year_constructed, pipe_size[:100] AS pipe_size, drainage_area[:200] AS drainage_area
FROM (
    SELECT *, 'MACP' AS inspection_type FROM inspections_macp
    UNION ALL BY NAME SELECT *, 'PACP' AS inspection_type FROM inspections_pacp
    UNION ALL BY NAME SELECT *, 'LACP' AS inspection_type FROM inspections_lacp
)
JOIN inspection_context USING (workhistoryoi, inspection_type, facilityoi)
JOIN clean_text_tags_first USING (workordertaskoi)
