-- The distinct history records, each with the id under which it is fed.
SELECT DISTINCT *,
       nullif(regexp_replace(lower(replace(dr_uuid, '-', '')), '(?s)^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5'), '') AS inspectionid
FROM work_history
