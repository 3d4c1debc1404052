WITH based AS (
    SELECT *,
           CASE WHEN facilitytype IN (1, 2) OR facilitytype = 10 AND unknfactype IN (2, 3) THEN 'MACP'
                WHEN facilitytype = 8 OR facilitytype = 10 AND unknfactype BETWEEN 4 AND 8 THEN 'PACP'
                WHEN facilitytype = 4 THEN 'LACP'
           END AS kind,
           if(contains(facilityid, '-') AND facilityid IN (SELECT connectionid FROM service_connections),
              regexp_replace(facilityid, '-[^-]*$', ''), regexp_replace(pipeid, '^(PIP|CBL)', '', 'i')) AS base,
           if(facilitytype = 1 OR facilitytype = 10 AND unknfactype = 3, '^MH', '^CB') AS prefix
    FROM facilities LEFT JOIN drain_pipes ON pipeoi = pipe_oi
)
SELECT facilityoi, kind AS inspection_type,
       nullif(left(CASE WHEN kind IN ('MACP', 'LACP') THEN NULL
                        WHEN facilitytype = 10 THEN regexp_replace(upper(unknfacid), '^U', '')
                        ELSE base END, 15), '') AS pipe_segment_reference,
       if(kind = 'LACP', nullif(base[:15], ''), NULL) AS lateral_segment_reference,
       if(kind = 'MACP', nullif(regexp_replace(upper(facilityid), prefix, ''), ''), NULL) AS manhole_number,
       nullif(usfacilityid[:15], '') AS upstream_mh, nullif(dsfacilityid[:15], '') AS downstream_mh
FROM based
