-- uses: change_outcomes
SELECT changeid, requestid, superseded_by, if(superseded_by IS NULL, new_status, call_status) AS call_status,
       if(superseded_by IS NULL, new_error, call_error) AS call_error
FROM (
    SELECT *, (SELECT max(s.changeid) FROM wr_changes s
               WHERE upper(trim(s.call_status, ' ')) = 'SUCCESS' AND s.changeid > c.changeid AND s.requestid = nullif(c.requestid, '')
                 AND upper(trim(s.changed_milestone_type, ' ')) = nullif(upper(trim(c.changed_milestone_type, ' ')), '')) AS superseded_by
    FROM change_outcomes c WHERE upper(trim(call_status, ' ')) = 'FAILED'
)
