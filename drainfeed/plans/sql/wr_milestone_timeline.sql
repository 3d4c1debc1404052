WITH changes AS (
    SELECT DISTINCT changeid, requestid, created_dt, upper(trim(changed_milestone_type, ' ')) AS milestone
    FROM wr_changes WHERE created_dt IS NOT NULL AND requestid <> '' AND trim(changed_milestone_type, ' ') <> ''
), marked AS (
    SELECT *, milestone IS DISTINCT FROM lag(milestone) OVER (PARTITION BY requestid ORDER BY created_dt, changeid) AS opens FROM changes
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY requestid ORDER BY created_dt, changeid)::INT AS step_number FROM marked
), runs AS (
    SELECT requestid, step_number, milestone, count(*) AS change_count, min(created_dt) AS entered_at FROM numbered GROUP BY ALL
)
SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS seconds_spent
FROM (SELECT *, lead(entered_at) OVER (PARTITION BY requestid ORDER BY step_number) AS left_at FROM runs)
