-- uses: staged_tasks, planned_dates_iso
SELECT project_sid, staging_id,
       to_json({sid: project_sid, account: {sid: 'account-1'}, name: coalesce(wotasktitle, ''), status: 'active',
                goal_state: 'autocode_complete', notes: 'Created by API test script',
                pacp_project_spec: {sid: 'pacp-1'}, lacp_project_spec: {sid: 'lacp-1'}, macp_project_spec: {sid: 'macp-1'},
                run_autocode_on_upload: false, date_started: date_started, estimated_completion_date: date_due,
                date_due: date_due, date_finished: NULL::VARCHAR,
                pacp_expected_inspection_count: 0, pacp_expected_linear_feet: 0,
                lacp_expected_inspection_count: 0, lacp_expected_linear_feet: 0,
                macp_expected_inspection_count: 0, macp_expected_linear_feet: 0})::VARCHAR AS document,
       to_base64(encode(document)) AS document_base64
FROM staged_tasks JOIN planned_dates_iso USING (staging_id)
WHERE polled AND project_sid IS NOT NULL
QUALIFY staging_id = max(staging_id) OVER (PARTITION BY project_sid)
