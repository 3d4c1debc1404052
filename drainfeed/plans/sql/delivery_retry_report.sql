WITH calls AS (
    SELECT *, row_number() OVER message - 1 AS retry, epoch_us(sent_at) - epoch_us(lag(replied_at) OVER message) AS pause,
           CASE success WHEN true THEN 'SUCCESS' WHEN false THEN 'REFUSED' ELSE 'FAULT' END AS result
    FROM (SELECT DISTINCT * FROM service_replies)
    WINDOW message AS (PARTITION BY endpoint, sid, changeid ORDER BY reply_id)
)
SELECT endpoint, sid, changeid, count(*) AS call_count, count(*) - count(success) AS fault_count,
       arg_max(result, reply_id) AS final_result,
       floor((epoch_us(max(replied_at)) - epoch_us(min(sent_at))) / 1000)::BIGINT AS elapsed_ms,
       count(*) FILTER (pause < least(pow(2, least(retry, 20) - 1), 120) * 1000000) AS early_retries,
       final_result = 'FAULT' AND call_count < 5 AS gave_up_early
FROM calls GROUP BY endpoint, sid, changeid
