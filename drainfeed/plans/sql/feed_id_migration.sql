-- uses: canonical_ids
SELECT f.* REPLACE (i.canonical AS inspectionid, p.canonical AS project_sid), count(*) OVER (PARTITION BY i.canonical) AS merged_rows
FROM inspection_feed f
JOIN canonical_ids i ON i.id = f.inspectionid
LEFT JOIN canonical_ids p ON p.id = f.project_sid
QUALIFY row_number() OVER (PARTITION BY i.canonical ORDER BY i.id = i.canonical DESC, lastupdate_dttm DESC NULLS LAST, i.id) = 1
