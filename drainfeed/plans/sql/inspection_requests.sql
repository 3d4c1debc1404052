-- The inspections to send that have a known kind, with empty text as null and with their request.
-- uses: inspections_to_send, header_cells
WITH fields AS (
    SELECT kind, unnest(regexp_split_to_array(names, '\s+')) AS field, generate_subscripts(regexp_split_to_array(names, '\s+'), 1) AS place
    FROM (VALUES
        ('LACP', 'InspectionID WorkOrder PO_Number Project Additional_Info Lateral_Segment_Reference Total_Length Size Pipe_Use
                  Material Street City Drainage_Area'),
        ('MACP', 'InspectionID Inspection_Type Pip_Type Upstream_MH Downstream_MH Pipe_Segment_Reference Lateral_Segment_Reference
                  Manhole_Number Pipe_Use Cover_Shape Additional_Info Facility_Type Facility_ID FacilityOI Shape Access_Type MH_Use
                  Material Wall_Material Bench_Material Channel_Material Wall_BySize Wall_Depth Elevation Height Up_Elevation
                  Up_Grade_To_Invert Down_Elevation Down_Grade_To_Invert Street City Total_Length Year_Constructed Size
                  Drainage_Area Feed_Status WorkOrder Project PO_Number'),
        ('PACP', 'InspectionID WorkOrder Project PO_Number Additional_Info Pipe_Segment_Reference Total_Length Year_Constructed
                  Pipe_Use Material Upstream_MH Downstream_MH Shape Drainage_Area Street City Height Up_Elevation
                  Up_Grade_To_Invert Down_Elevation Down_Grade_To_Invert')) l(kind, names)
), routed AS (
    SELECT inspectionid AS id, trim(inspection_type, E' \t\r\n') AS kind,
           if(COLUMNS('.+')::VARCHAR = '', NULL, COLUMNS('.+')) AS "\0"
    FROM inspections_to_send
), headers AS (
    SELECT id, count(*)::INT AS field_count, string_agg('"' || field || '":' || json_value, ',' ORDER BY place) AS members
    FROM routed JOIN fields USING (kind) JOIN header_cells c ON c.inspectionid = id AND column_name = lower(field)
    GROUP BY id
)
SELECT *, '{"items":[{"project_sid":' || to_json(project_sid)::VARCHAR || ',"header":{' || members || '}}]}' AS request
FROM routed JOIN headers USING (id)
