-- uses: pipe_links, downstream_nodes
WITH loops AS (
    SELECT there.node, min(there.reached) AS loop_id, count(*) AS loop_nodes
    FROM downstream_nodes there JOIN downstream_nodes back ON back.node = there.reached AND back.reached = there.node
    GROUP BY ALL
)
SELECT pipeoi, src AS usfacilityid, dst AS dsfacilityid, a.loop_id, a.loop_nodes
FROM pipe_links JOIN loops a ON a.node = src JOIN loops b ON b.node = dst AND b.loop_id = a.loop_id
