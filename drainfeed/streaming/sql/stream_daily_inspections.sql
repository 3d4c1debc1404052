-- uses: inspection_context
SELECT createdate_dttm::DATE AS created_day, site_oi, inspection_type, count(*) AS inspection_count, max(createdate_dttm) AS last_created_at
FROM inspection_context WHERE createdate_dttm IS NOT NULL
GROUP BY ALL
