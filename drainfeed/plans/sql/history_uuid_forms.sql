-- uses: history_records
SELECT workhistoryoi, inspectionid AS canonical_uuid,
       nullif(upper(replace(trim(dr_uuid, ' '), '-', '')), '') AS match_key,
       coalesce(regexp_full_match(replace(dr_uuid, '-', ''), '[0-9a-fA-F]{32}'), false) AS well_formed,
       unhex(CASE WHEN well_formed THEN replace(dr_uuid, '-', '') END) AS raw_uuid
FROM history_records
