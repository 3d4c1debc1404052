-- The entries of the code maps that a value can match.
SELECT map_name, upper(trim(source_value, ' ')) AS lookup_key, nullif(target_code, '') AS code
FROM code_maps
WHERE trim(source_value, ' ') <> ''
