-- uses: change_outcomes
SELECT changeid, requestid, title, reply_id, http_status, error_text,
       concat('Change ', changeid, ' (', title, ') did not reach the customer portal. ',
              if(reply_id IS NULL, 'There was no reply.', concat_ws(' ', 'Last reply:', http_status, error_text))) AS body
FROM change_outcomes WHERE pending AND success IS NULL
