-- uses: inspection_context, lookup_entries
SELECT DISTINCT workhistoryoi, facilityoi, 'Pipe' AS pip_type,
       MAP {'FOUNDATION': 'PN', 'SANITARY': 'SS', 'STORM': 'SW', 'COMBINED': 'CB',
            'WATER': 'XX', 'NOT APPLICABLE': 'XX', 'N/A': 'XX', 'NA': 'XX'}[upper(trim(wwtype, ' '))] AS pipe_use,
       coalesce(materials.code, nullif(p.material, '')) AS material, shapes.code AS shape,
       CASE WHEN facility_type = 10 AND unknown_type IN (4, 5) THEN facility_id
            ELSE nullif(regexp_replace(pipeid, '^(PIP|CBL)', '', 'i'), '')
       END AS pipe_segment_reference,
       nullif(usfacilityid, '') AS upstream_mh, nullif(dsfacilityid, '') AS downstream_mh, diameter_fl AS height,
       usgroundelev_fl AS up_elevation, usinvertelev_fl AS up_grade_to_invert,
       dsgroundelev_fl AS down_elevation, dsinvertelev_fl AS down_grade_to_invert,
       nullif(street, '') AS street, length_fl AS total_length, yearconst AS year_constructed,
       nullif(usneighbour, '') AS drainage_area
FROM inspection_context
JOIN facilities USING (facilityoi)
LEFT JOIN drain_pipes p ON pipeoi = pipe_oi
LEFT JOIN lookup_entries materials ON materials.map_name = 'MATERIAL' AND materials.lookup_key = upper(trim(p.material, ' '))
LEFT JOIN lookup_entries shapes ON shapes.map_name = 'SHAPE' AND shapes.lookup_key = upper(trim(p.shape, ' '))
WHERE inspection_type = 'PACP'
