-- uses: inspection_context, lookup_entries
SELECT DISTINCT workhistoryoi, facilityoi, if(basin, 'ACB', 'AMH') AS access_type,
       nullif(regexp_replace(facility_id, if(basin, '^CB', '^MH'), ''), '') AS manhole_number,
       CASE upper(trim(wwtype, ' '))
           WHEN 'COMBINED' THEN 'CB' WHEN 'SANITARY' THEN 'SS' WHEN 'STORM' THEN 'SW'
           WHEN 'FOUNDATION DRAIN' THEN 'ZZ' WHEN 'NOT APPLICABLE' THEN 'ZZ'
       END AS mh_use,
       cover.code AS cover_shape, wall.code AS wall_material, benches.code AS bench_material, channels.code AS channel_material,
       diameter_fl AS wall_bysize, depth_fl AS wall_depth, if(basin, NULL, groundelevat_fl) AS elevation,
       if(basin, nullif(framecover, ''), NULL) AS frame_material,
       if(facility_type = 1, NULL, facility_id) AS pipe_segment_reference,
       nullif(street, '') AS street, nullif(neighbourhd, '') AS drainage_area
FROM (SELECT *, facility_type = 2 OR facility_type = 10 AND unknown_type = 2 AS basin FROM inspection_context)
LEFT JOIN access_structures ON structureid = facility_id AND structure_kind = if(basin, 'CATCHBASIN', 'MANHOLE')
LEFT JOIN lookup_entries cover ON cover.map_name = 'SHAPE' AND cover.lookup_key = upper(trim(shape, ' '))
LEFT JOIN lookup_entries wall ON wall.map_name = if(facility_type = 1, 'WALL', NULL) AND wall.lookup_key = upper(trim(cone, ' '))
LEFT JOIN lookup_entries benches ON benches.map_name = if(facility_type = 1, 'WALL', NULL) AND benches.lookup_key = upper(trim(bench, ' '))
LEFT JOIN lookup_entries channels ON channels.map_name = if(facility_type = 1, 'WALL', NULL) AND channels.lookup_key = upper(trim(channel, ' '))
WHERE inspection_type = 'MACP'
