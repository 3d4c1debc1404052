-- uses: inspection_context
SELECT CASE grouping(site_oi, inspection_type, created_month) WHEN 0 THEN 'MONTH' WHEN 1 THEN 'KIND' WHEN 3 THEN 'SITE' ELSE 'ALL' END AS total_level,
       site_oi, inspection_type, created_month, count(*) AS inspection_count,
       count(DISTINCT facilityoi) AS facility_count, count(DISTINCT workordertaskoi) AS task_count
FROM (SELECT *, coalesce(strftime(createdate_dttm, '%Y-%m'), 'unknown') AS created_month FROM inspection_context)
GROUP BY ROLLUP (site_oi, inspection_type, created_month)
