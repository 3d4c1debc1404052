-- Every node paired with itself and with each node that it drains to.
-- uses: pipe_links
WITH RECURSIVE walk(node, reached) AS (
    SELECT DISTINCT node, node FROM (SELECT unnest([src, dst]) AS node FROM pipe_links)
    UNION
    SELECT node, dst FROM walk JOIN pipe_links ON src = reached
)
SELECT * FROM walk
