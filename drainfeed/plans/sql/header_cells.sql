-- Every filled column of every inspection to send, as text and as a JSON value.
-- uses: inspections_to_send
SELECT id AS inspectionid, if(name = 'pipe_size', 'size', name) AS column_name, cell, is_number,
       if(is_number, cell, to_json(cell)::VARCHAR) AS json_value
FROM (
    SELECT *, regexp_matches(name, '^(facility_type|facilityoi|wall_bysize|wall_depth|height|total_length|year_constructed)$|elevation|invert') AS is_number
    FROM (SELECT inspectionid AS id, COLUMNS(*)::VARCHAR FROM inspections_to_send)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
)
WHERE cell <> ''
