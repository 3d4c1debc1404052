-- uses: project_documents, planned_dates_iso
SELECT project_sid, 'account-1' AS account_sid, coalesce(wotasktitle, '') AS name, 'active' AS status,
       'autocode_complete' AS goal_state, date_started, date_due AS estimated_completion_date, date_due, date_due AS date_finished,
       replace(document, '"date_finished":null', '"date_finished":"' || date_due || '"') AS request
FROM project_documents JOIN planned_dates_iso USING (staging_id) JOIN task_staging USING (staging_id)
