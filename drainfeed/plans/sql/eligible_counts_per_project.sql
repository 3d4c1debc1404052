-- uses: inspections_to_send
SELECT sid AS project_sid, count(*) AS inspection_count, count(*) FILTER (kind = 'MACP') AS macp_count,
       count(*) FILTER (kind = 'PACP') AS pacp_count, count(*) FILTER (kind = 'LACP') AS lacp_count,
       count(*) FILTER (kind NOT IN ('MACP', 'PACP', 'LACP')) AS unknown_count
FROM (SELECT trim(regexp_replace(project_sid, '[ \t\r\n]+', ' ', 'g'), ' ') AS sid, trim(inspection_type, E' \t\r\n') AS kind
      FROM inspections_to_send)
GROUP BY sid
