WITH lives AS (
    SELECT if(trim(inspection_type, ' ') IN ('MACP', 'PACP', 'LACP'), trim(inspection_type, ' '), 'OTHER') AS kind,
           createdate_dttm::DATE AS opened_on, if(accepted_on < opened_on, opened_on, accepted_on) AS closed_on
    FROM inspection_feed
    LEFT JOIN (SELECT sid, min(replied_at)::DATE AS accepted_on FROM service_replies WHERE endpoint = 'INSPECTION' AND success GROUP BY sid)
           ON sid = inspectionid
    WHERE createdate_dttm IS NOT NULL
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS backlog_day
    FROM (SELECT min(opened_on) AS first_day, max(coalesce(closed_on, opened_on)) AS last_day FROM lives)
), seen AS (
    SELECT *, if(opened_on <= backlog_day AND coalesce(closed_on > backlog_day, true), backlog_day - opened_on, NULL) AS open_days
    FROM lives, calendar
)
SELECT kind, backlog_day, count(*) FILTER (opened_on = backlog_day) AS opened, count(*) FILTER (closed_on = backlog_day) AS closed,
       count(open_days) AS backlog, max(open_days)::INT AS oldest_days
FROM seen GROUP BY kind, backlog_day
