-- uses: pipe_links
WITH RECURSIVE sides AS (
    SELECT src, dst FROM pipe_links UNION SELECT dst, src FROM pipe_links
), smallest(node, label) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM sides
    UNION ALL
    SELECT dst, min(changed.label)
    FROM smallest changed JOIN sides ON src = changed.node JOIN recurring.smallest known ON known.node = dst
    WHERE changed.label < known.label GROUP BY dst
)
SELECT node AS node_id, label AS component_id, count(*) OVER (PARTITION BY label) AS node_count,
       (sum(pipes) OVER (PARTITION BY label))::BIGINT AS pipe_count
FROM smallest LEFT JOIN (SELECT src AS node, count(*) AS pipes FROM pipe_links GROUP BY ALL) USING (node)
