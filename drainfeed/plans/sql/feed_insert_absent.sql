-- uses: legacy_segment_references, legacy_attribute_codes
SELECT upper(replace(dr_uuid, '-', '')) AS inspectionid, upper(replace(task_uuid, '-', '')) AS project_sid, inspection_type,
       nullif(work_order_uuid, '') AS work_order_uuid, left(concat(wonumber, '.', tasknumber), 15) AS workorder,
       nullif(wotasktitle[:503], '') AS project, nullif(assetnumber[:50], '') AS po_number,
       nullif(longdescript, '') AS additional_information, pipe_segment_reference, lateral_segment_reference, manhole_number,
       material, pipe_use, coalesce(cover_shape, 'Z') AS cover_shape, upstream_mh, downstream_mh, 'NEW' AS feed_status
FROM work_history
JOIN work_tasks ON workordertaskoi = wotask_oi
JOIN work_orders ON workordersoi = workorder_oi
LEFT JOIN legacy_segment_references r ON r.facilityoi = facility_oi
LEFT JOIN legacy_attribute_codes c ON c.facilityoi = facility_oi
WHERE site_oi = 58
  AND regexp_full_match(replace(dr_uuid, '-', ''), '[0-9a-fA-F]{32}')
  AND regexp_full_match(replace(task_uuid, '-', ''), '[0-9a-fA-F]{32}')
  AND upper(replace(dr_uuid, '-', '')) NOT IN (SELECT upper(replace(f.inspectionid, '-', '')) FROM inspection_feed f)
QUALIFY row_number() OVER (PARTITION BY upper(replace(dr_uuid, '-', '')) ORDER BY workhistoryoi) = 1
