-- Every non-blank value in a column that a code map serves.
SELECT source_column, map_name, upper(trim(value, ' ')) AS lookup_key
FROM (
    SELECT 'drain_pipes.material' AS source_column, 'MATERIAL' AS map_name, material AS value FROM drain_pipes
    UNION ALL SELECT 'service_connections.pipetype', 'MATERIAL', pipetype FROM service_connections
    UNION ALL SELECT 'drain_pipes.shape', 'SHAPE', shape FROM drain_pipes
    UNION ALL SELECT 'access_structures.shape', 'SHAPE', shape FROM access_structures
    UNION ALL SELECT 'access_structures.cone', 'WALL', cone FROM access_structures
    UNION ALL SELECT 'access_structures.bench', 'WALL', bench FROM access_structures
    UNION ALL SELECT 'access_structures.channel', 'WALL', channel FROM access_structures
)
WHERE trim(value, ' ') <> ''
