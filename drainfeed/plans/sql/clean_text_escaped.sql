-- uses: unescaped_descriptions
SELECT workordertaskoi,
       nullif(unescaped.regexp_replace('&lt;!DOCTYPE[^&gt;]*&gt;', '', 'gi')
           .regexp_replace('&lt;head[^&gt;]*&gt;.*?&lt;/head&gt;', '', 'gis')
           .regexp_replace('&lt;style[^&gt;]*&gt;.*?&lt;/style&gt;', '', 'gis')
           .regexp_replace('&lt;script[^&gt;]*&gt;.*?&lt;/script&gt;', '', 'gis')
           .regexp_replace('&lt;[^&gt;]+&gt;', '', 'g')
           .regexp_replace('[[:space:]]+', ' ', 'g').trim(' ').replace('&amp;', '&'), '') AS clean_text
FROM unescaped_descriptions
