-- uses: pipe_links, downstream_nodes
WITH links AS (
    SELECT *, EXISTS (FROM facilities JOIN work_history ON facility_oi = facilityoi WHERE pipe_oi = pipeoi) AS inspected FROM pipe_links
)
SELECT reached AS node_id, count(pipeoi) AS upstream_pipes,
       sum(if(isfinite(length_fl) AND length_fl > 0, length_fl, 0)) AS upstream_length,
       count(*) FILTER (NOT inspected) AS uninspected_pipes
FROM downstream_nodes LEFT JOIN links ON dst = node
GROUP BY reached
