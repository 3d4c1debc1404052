-- uses: pipe_links
WITH RECURSIVE nodes AS (
    SELECT DISTINCT unnest([src, dst]) AS node FROM pipe_links
), traced(node, outfall, hops) USING KEY (node) AS (
    SELECT node, node, 0 FROM nodes WHERE node NOT IN (SELECT src FROM pipe_links WHERE src <> dst)
    UNION ALL
    SELECT src, min(outfall), min(hops) + 1
    FROM traced JOIN pipe_links ON dst = node
    WHERE src NOT IN (SELECT node FROM recurring.traced) GROUP BY src
)
SELECT node AS node_id, outfall AS outfall_id, hops FROM nodes LEFT JOIN traced USING (node)
