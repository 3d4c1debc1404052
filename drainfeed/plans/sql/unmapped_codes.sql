-- uses: lookup_entries, coded_values
SELECT source_column, lookup_key, map_name, count(*) AS row_count,
       EXISTS (FROM lookup_entries e WHERE e.map_name = v.map_name AND e.lookup_key = v.lookup_key) AS listed
FROM coded_values v ANTI JOIN (FROM lookup_entries WHERE code IS NOT NULL) USING (map_name, lookup_key)
GROUP BY source_column, lookup_key, map_name
