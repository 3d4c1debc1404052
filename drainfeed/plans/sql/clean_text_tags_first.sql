-- uses: unescaped_descriptions
SELECT workordertaskoi,
       nullif(unescaped.replace('&lt;', '<').replace('&gt;', '>').replace('&nbsp;', ' ')
           .replace('&quot;', '"').replace('&#39;', '''').replace('&amp;', '&')
           .regexp_replace('<[^>]+>', ' ', 'g')
           .regexp_replace('[[:space:]]+', ' ', 'g').trim(' '), '') AS clean_text
FROM unescaped_descriptions
