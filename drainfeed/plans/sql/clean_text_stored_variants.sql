-- uses: decoded_descriptions
SELECT workordertaskoi, from_tags_first AS via_tags_first, from_escaped AS via_escaped, from_unescaped AS direct_text,
       from_tags_first IS DISTINCT FROM from_unescaped AS tags_first_differs,
       from_escaped IS DISTINCT FROM from_unescaped AS escaped_differs
FROM decoded_descriptions
