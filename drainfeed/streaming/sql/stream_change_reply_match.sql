SELECT DISTINCT c.changeid, reply_id, requestid, success, (epoch_us(replied_at) - epoch_us(created_dt)) // 1000 AS delay_ms
FROM wr_changes c
LEFT JOIN service_replies r ON endpoint = 'CHANGE' AND r.changeid = c.changeid AND replied_at BETWEEN created_dt AND created_dt + INTERVAL 1 HOUR
WHERE created_dt IS NOT NULL
