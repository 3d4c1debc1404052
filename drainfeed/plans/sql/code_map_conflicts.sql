-- uses: coded_values
WITH entries AS (SELECT map_name, upper(trim(source_value, ' ')) AS lookup_key, target_code AS code FROM code_maps)
SELECT map_name, lookup_key, count(*) AS entry_count, coalesce(string_agg(DISTINCT code, ',' ORDER BY code), '') AS codes,
       count(DISTINCT code) > 1 AS ambiguous,
       (SELECT count(*) FROM coded_values v WHERE v.map_name = e.map_name AND v.lookup_key = e.lookup_key) AS use_count
FROM entries e WHERE lookup_key <> '' GROUP BY map_name, lookup_key HAVING count(*) > 1
