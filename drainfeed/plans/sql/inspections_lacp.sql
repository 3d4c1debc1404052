-- uses: inspection_context, lookup_entries
SELECT DISTINCT workhistoryoi, facilityoi, 'Service Connection' AS pip_type,
       MAP {'FOUNDATION': 'PN', 'SANITARY': 'SS', 'STORM': 'SW',
            'WATER': 'XX', 'NOT APPLICABLE': 'XX', 'N/A': 'XX', 'NA': 'XX'}[upper(trim(recordtype, ' '))] AS pipe_use,
       coalesce(code, nullif(pipetype, '')) AS material,
       if(facility_type = 10, facility_id, regexp_replace(connectionid, '(?s)^(.+)-[^-]*$', '\1')) AS lateral_segment_reference,
       nullif(street, '') AS street, pipelength AS total_length, nullif(pipesize, '') AS pipe_size,
       nullif(neighbourhd, '') AS drainage_area
FROM inspection_context
LEFT JOIN service_connections ON connectionid = facility_id
LEFT JOIN lookup_entries ON map_name = 'MATERIAL' AND lookup_key = upper(trim(pipetype, ' '))
WHERE inspection_type = 'LACP'
