-- The last reply to each project, inspection and change.
SELECT * FROM service_replies
QUALIFY row_number() OVER (PARTITION BY endpoint, if(endpoint = 'CHANGE', changeid::VARCHAR, sid) ORDER BY reply_id DESC) = 1
