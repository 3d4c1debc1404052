-- uses: inspection_context, canonical_ids
SELECT p.canonical AS project_sid, i.canonical AS inspectionid,
       string_agg(DISTINCT inspection_type, ',' ORDER BY inspection_type) AS kinds,
       count(DISTINCT workhistoryoi) AS record_count, count(*) > count(DISTINCT workhistoryoi) AS same_record
FROM inspection_context
JOIN canonical_ids p ON p.id = work_order_task_uuid AND p.canonical <> ''
JOIN canonical_ids i ON i.id = dr_uuid AND i.canonical <> ''
GROUP BY ALL HAVING count(DISTINCT inspection_type) > 1
