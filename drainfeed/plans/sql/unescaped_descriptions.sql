-- Task descriptions with their double escapes undone.
SELECT workordertaskoi, longdescript,
       longdescript.replace('&amp;lt;', '&lt;').replace('&amp;gt;', '&gt;').replace('&amp;nbsp;', '&nbsp;')
           .replace('&amp;quot;', '&quot;').replace('&amp;#39;', '&#39;').replace('&amp;amp;', '&amp;') AS unescaped
FROM work_tasks
