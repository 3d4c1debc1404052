WITH texts AS (
    SELECT staging_id, unnest(['started', 'due']) AS which, upper(unnest([plndstrtdate_dttm, plndcompdate_dttm])) AS t
    FROM task_staging
), parts AS (
    SELECT staging_id, which,
           unnest(regexp_extract(coalesce(t, ''),
               '^(\d{4}-\d\d-\d\d)(?:([T ])(\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(Z|[+-]\d\d:\d\d)?)?$',
               ['d', 'sep', 'hh', 'mi', 'ss', 'fraction', 'off']))
    FROM texts
), spelled AS (
    SELECT staging_id, which,
           CASE WHEN try_cast(d AS DATE) IS NOT NULL AND hh <= '23' AND mi <= '59' AND ss <= '59'
                     AND (off = '' OR sep = 'T') AND off[2:] <= '18:00' AND off[5:] <= '59'
                THEN d || 'T' || lpad(hh, 2, '0') || ':' || lpad(mi, 2, '0') || ':' || lpad(ss, 2, '0')
                     || rtrim('.' || fraction, '.0') || if(off[2:] IN ('', '00:00'), 'Z', off)
           END AS iso
    FROM parts
)
SELECT staging_id,
       coalesce(s.iso, '2026-01-01T00:00:00Z') AS date_started, coalesce(d.iso, '2026-01-01T00:00:00Z') AS date_due,
       s.iso IS NULL AS started_defaulted, d.iso IS NULL AS due_defaulted
FROM spelled s JOIN spelled d USING (staging_id)
WHERE s.which = 'started' AND d.which = 'due'
