-- uses: project_documents
WITH joined AS (
    SELECT p.project_sid, trim(inspection_type, ' ') AS kind, if(isfinite(total_length) AND total_length > 0, total_length, 0) AS metres
    FROM project_documents p
    LEFT JOIN inspection_feed f ON upper(replace(trim(f.project_sid, ' '), '-', '')) = upper(replace(p.project_sid, '-', ''))
)
SELECT project_sid,
       count(*) FILTER (kind = 'PACP') AS pacp_expected_inspection_count,
       sum(if(kind = 'PACP', metres, 0)) / 0.3048 AS pacp_expected_linear_feet,
       count(*) FILTER (kind = 'LACP') AS lacp_expected_inspection_count,
       sum(if(kind = 'LACP', metres, 0)) / 0.3048 AS lacp_expected_linear_feet,
       count(*) FILTER (kind = 'MACP') AS macp_expected_inspection_count
FROM joined GROUP BY project_sid
