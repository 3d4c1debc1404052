-- uses: change_outcomes
SELECT changeid, requestid, changed_milestone_type, status_lastupdated_dt, changed_milestone_date, milestone_lastupdated_dt,
       comm_lastupdated_dt, created_dt, if(pending, new_status, call_status) AS call_status,
       if(pending, new_error, call_error) AS call_error, if(pending, if(success IS NULL, 'FAULT', 'REPLY'), NULL) AS outcome_source
FROM change_outcomes
