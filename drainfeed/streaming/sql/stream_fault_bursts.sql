WITH faults AS (
    SELECT *, coalesce(replied_at > lag(replied_at) OVER (PARTITION BY endpoint ORDER BY replied_at) + INTERVAL 10 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM service_replies WHERE success IS NULL AND replied_at IS NOT NULL)
)
SELECT endpoint, min(replied_at) AS first_fault_at, max(replied_at) AS last_fault_at, count(*) AS fault_count, min(reply_id) AS first_reply_id
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY endpoint ORDER BY replied_at) AS burst FROM faults)
GROUP BY endpoint, burst HAVING count(*) >= 3
