-- uses: loaded_lines
SELECT * FROM surveys_raw
UNION ALL
SELECT cells[1], cells[2], cells[3]::DATE, cells[4]::INT, cells[5]::INT, cells[6]::INT, cells[7], cells[8],
       delivered_at, file_name
FROM loaded_lines WHERE feed = 'surveys'
