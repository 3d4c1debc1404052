-- uses: decoded_descriptions
SELECT workordertaskoi, from_raw AS clean_text, from_unescaped AS unescaped_text FROM decoded_descriptions
