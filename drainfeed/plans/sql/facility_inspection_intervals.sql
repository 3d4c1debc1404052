WITH visits AS (
    SELECT *, createdate_dttm::DATE - lag(createdate_dttm::DATE) OVER (PARTITION BY facility_oi ORDER BY createdate_dttm, workhistoryoi) AS gap
    FROM (SELECT DISTINCT * FROM work_history WHERE createdate_dttm IS NOT NULL)
)
SELECT facilityoi, facilityid, count(workhistoryoi) AS visit_count,
       last(workhistoryoi ORDER BY createdate_dttm, workhistoryoi) AS last_workhistoryoi, max(createdate_dttm) AS last_visit_at,
       max(gap)::INT AS longest_gap_days, count(*) FILTER (gap <= 30) AS quick_returns
FROM facilities LEFT JOIN visits ON facility_oi = facilityoi
GROUP BY ALL
