WITH pipes AS (
    SELECT coalesce(nullif(upper(trim(usneighbour, ' ')), ''), 'UNKNOWN') AS area,
           if(isfinite(length_fl) AND length_fl > 0, length_fl, 0) AS metres,
           EXISTS (FROM facilities JOIN work_history ON facility_oi = facilityoi
                   WHERE pipe_oi = pipeoi AND year(createdate_dttm) = 2025) AS inspected
    FROM drain_pipes
)
SELECT area, count(*) AS pipe_count, count(*) FILTER (inspected) AS inspected_pipes, sum(metres) AS total_length,
       sum(if(inspected, metres, 0)) AS inspected_length, inspected_length / nullif(total_length, 0) AS coverage
FROM pipes GROUP BY area
