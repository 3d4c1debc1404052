-- The decode-first cleaning of each of the four texts that it is ever applied to.
-- uses: unescaped_descriptions, clean_text_tags_first, clean_text_escaped
WITH inputs AS (
    SELECT workordertaskoi, 'raw' AS origin, longdescript AS content FROM work_tasks
    UNION ALL SELECT workordertaskoi, 'unescaped', unescaped FROM unescaped_descriptions
    UNION ALL SELECT workordertaskoi, 'tags_first', clean_text FROM clean_text_tags_first
    UNION ALL SELECT workordertaskoi, 'escaped', clean_text FROM clean_text_escaped
), cleaned AS (
    SELECT workordertaskoi, origin,
           nullif(content.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
               .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&')
               .regexp_replace('<!DOCTYPE[^>]*>', '', 'gi')
               .regexp_replace('<head[^>]*>.*?</head>', '', 'gis')
               .regexp_replace('<style[^>]*>.*?</style>', '', 'gis')
               .regexp_replace('<script[^>]*>.*?</script>', '', 'gis')
               .regexp_replace('<[^>]+>', '', 'g')
               .regexp_replace('[[:space:]]+', ' ', 'g').trim(' '), '') AS plain
    FROM inputs
)
SELECT workordertaskoi,
       max(plain) FILTER (origin = 'raw') AS from_raw,
       max(plain) FILTER (origin = 'unescaped') AS from_unescaped,
       max(plain) FILTER (origin = 'tags_first') AS from_tags_first,
       max(plain) FILTER (origin = 'escaped') AS from_escaped
FROM cleaned
GROUP BY workordertaskoi
