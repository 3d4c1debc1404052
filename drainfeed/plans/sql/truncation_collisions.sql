-- uses: inspections_view
SELECT column_name, cell[:15] AS cut_value, count(DISTINCT cell) AS value_count, min(cell) AS first_full_value,
       max(cell) AS last_full_value, count(DISTINCT workhistoryoi) AS history_rows
FROM inspections_view
UNPIVOT (cell FOR column_name IN (work_orders_number, pipe_segment_reference, lateral_segment_reference, manhole_number,
                                  upstream_mh, downstream_mh))
GROUP BY ALL HAVING count(DISTINCT cell) > 1
