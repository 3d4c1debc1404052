-- uses: lookup_entries
SELECT facilityoi,
       coalesce(min(laterals.code) FILTER (facilitytype = 4), min(materials.code), min(nullif(p.material, ''))) AS material,
       min(MAP {'COMBINED': 'CB', 'FOUNDATION DRAIN': 'PN', 'SANITARY': 'SS', 'STORM': 'SW',
                'WATER': 'XX', 'NOT APPLICABLE': 'XX', 'N/A': 'XX', 'NA': 'XX'}[upper(trim(
           CASE WHEN facilitytype = 2 OR facilitytype = 10 AND unknfactype = 2 THEN b.wwtype
                WHEN facilitytype = 8 OR facilitytype = 10 AND unknfactype = 4 THEN p.wwtype END, ' '))]) AS pipe_use,
       coalesce(min(shapes.code), 'Z') AS cover_shape
FROM facilities
LEFT JOIN drain_pipes p ON pipeoi = pipe_oi
LEFT JOIN access_structures b ON structure_kind = 'CATCHBASIN' AND structureid = nullif(facilityid, '')
LEFT JOIN service_connections ON connectionid = nullif(facilityid, '')
LEFT JOIN lookup_entries laterals ON laterals.map_name = 'MATERIAL' AND laterals.lookup_key = upper(trim(pipetype, ' '))
LEFT JOIN lookup_entries materials ON materials.map_name = 'MATERIAL' AND materials.lookup_key = upper(trim(p.material, ' '))
LEFT JOIN lookup_entries shapes ON shapes.map_name = 'SHAPE' AND shapes.lookup_key = upper(trim(if(facilitytype = 8, p.shape, b.shape), ' '))
GROUP BY facilityoi
