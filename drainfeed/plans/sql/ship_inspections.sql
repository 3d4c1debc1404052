-- uses: inspection_outcomes, inspections_to_send
SELECT * FROM inspection_outcomes SEMI JOIN inspections_to_send USING (inspectionid)
