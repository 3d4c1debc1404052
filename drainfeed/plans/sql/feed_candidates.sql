-- Every row of the view as a feed row, with its site and its rank among the rows of its inspection.
-- uses: inspections_view, inspection_context, canonical_ids, decoded_descriptions
WITH shaped AS (
    SELECT i.canonical AS inspectionid, p.canonical AS project_sid, inspection_type, v.work_order_uuid,
           v.work_orders_number[:15] AS workorder, v.work_order_task_title AS project, v.asset_number[:50] AS po_number,
           from_tags_first AS additional_information, pipe_segment_reference[:15] AS pipe_segment_reference,
           lateral_segment_reference[:15] AS lateral_segment_reference, manhole_number[:15] AS manhole_number,
           material, pipe_use, coalesce(cover_shape, 'Z') AS cover_shape,
           upstream_mh[:15] AS upstream_mh, downstream_mh[:15] AS downstream_mh, v.facility_type, v.facility_id, v.facilityoi,
           pip_type, shape, access_type, mh_use, wall_material, bench_material, channel_material, wall_bysize, wall_depth,
           elevation, frame_material, height, up_elevation, up_grade_to_invert, down_elevation, down_grade_to_invert,
           street, total_length, year_constructed, pipe_size, drainage_area, v.unknown_type,
           v.createdate_dttm, v.lastupdate_dttm, 'NEW' AS feed_status, site_oi, workhistoryoi
    FROM inspections_view v
    JOIN inspection_context USING (workhistoryoi, inspection_type)
    JOIN decoded_descriptions USING (workordertaskoi)
    JOIN canonical_ids i ON i.id = v.dr_uuid AND i.canonical <> ''
    JOIN canonical_ids p ON p.id = v.work_order_task_uuid AND p.canonical <> ''
)
SELECT * EXCLUDE (workhistoryoi),
       row_number() OVER (
           PARTITION BY inspectionid
           ORDER BY lastupdate_dttm DESC NULLS LAST, workhistoryoi DESC, inspection_type, bench_material, channel_material,
                    cover_shape, drainage_area, elevation, frame_material, material, mh_use, pipe_size, pipe_use, shape,
                    street, total_length, wall_bysize, wall_depth, wall_material
       ) AS preference
FROM shaped
