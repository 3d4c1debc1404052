-- uses: lookup_entries, unmapped_codes
WITH unmapped AS (
    SELECT map_name, lookup_key, sum(row_count)::BIGINT AS row_count FROM unmapped_codes GROUP BY ALL
), pairs AS (
    SELECT map_name, u.lookup_key, e.lookup_key AS entry, code, list_distinct(string_split(e.lookup_key, '')) AS alphabet
    FROM unmapped u JOIN lookup_entries e USING (map_name) WHERE code IS NOT NULL
), measured AS (
    -- DuckDB counts edits in bytes, so both texts are first respelled with one byte per code point.
    SELECT *, levenshtein(
        array_to_string([chr(1 + coalesce(list_position(alphabet, c), 0)) FOR c IN string_split(lookup_key, '')], ''),
        array_to_string([chr(1 + list_position(alphabet, c)) FOR c IN string_split(entry, '')], ''))::INT AS distance
    FROM pairs
)
SELECT map_name, lookup_key, row_count, entry AS suggested_value, code AS suggested_code, distance AS edit_distance
FROM unmapped LEFT JOIN (FROM measured WHERE distance <= 2) USING (map_name, lookup_key)
QUALIFY row_number() OVER (PARTITION BY map_name, lookup_key ORDER BY distance, entry, code) = 1
