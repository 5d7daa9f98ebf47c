SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM feed_lines
