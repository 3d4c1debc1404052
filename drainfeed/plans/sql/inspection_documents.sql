-- uses: inspections_to_send, header_cells
WITH fields AS (
    SELECT inspectionid, unnest(names) AS field, generate_subscripts(names, 1) AS place
    FROM (SELECT inspectionid, regexp_split_to_array(
        'project_sid InspectionID Inspection_Type Pip_Type Surveyed_By Certificate_Number Material WorkOrder PO_Number Project
         Additional_Info Inspection_Status Upstream_MH Downstream_MH Pipe_Segment_Reference Lateral_Segment_Reference
         Access_Point Manhole_Number Pipe_Use Cover_Shape Facility_ID Shape Access_Type MH_Use Wall_Material Bench_Material
         Channel_Material Wall_BySize Wall_Depth Elevation Frame_Material Height Up_Elevation Up_Grade_To_Invert Down_Elevation
         Down_Grade_To_Invert Street City Total_Length Year_Constructed Size Drainage_Area Feed_Status', '\s+') AS names
        FROM inspections_to_send)
), texts AS (
    SELECT f.inspectionid, field, place,
           trim(regexp_replace(CASE WHEN is_number THEN regexp_replace(cell, '\.0$', '')
                                    WHEN field = 'Additional_Info' THEN translate(coalesce(cell, ''), '\"', '')
                                    ELSE coalesce(cell, '') END, '[ \t\r\n]+', ' ', 'g'), ' ') AS content
    FROM fields f LEFT JOIN header_cells c ON c.inspectionid = f.inspectionid AND column_name = lower(field)
), joined AS (
    SELECT inspectionid, list(content ORDER BY place) AS contents,
           string_agg('"' || field || '":' || to_json(content)::VARCHAR, ',' ORDER BY place) FILTER (place > 1) AS members
    FROM texts GROUP BY inspectionid
)
SELECT inspectionid, 'inspect_' || contents[1] || '_' || contents[2] || '.json' AS file_name,
       '{"items":[{"project_sid":' || to_json(contents[1])::VARCHAR || ',"header":{' || members || '}}]}' AS document,
       to_base64(encode(document)) AS document_base64
FROM joined
