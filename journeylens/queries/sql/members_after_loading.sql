-- uses: loaded_lines
SELECT * FROM members_raw
UNION ALL
SELECT cells[1], cells[2]::INT, cells[3], cells[4], cells[5]::INT, cells[6], cells[7], cells[8], cells[9]::DATE,
       delivered_at, file_name
FROM loaded_lines WHERE feed = 'members'
