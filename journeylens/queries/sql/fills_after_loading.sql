-- uses: loaded_lines
SELECT * FROM pharmacy_raw
UNION ALL
SELECT cells[1], cells[2], cells[3]::DATE, cells[4], cells[5]::DOUBLE, cells[6]::INT, cells[7], cells[8]::BOOLEAN,
       cells[9], delivered_at, file_name
FROM loaded_lines WHERE feed = 'pharmacy'
