-- uses: loaded_lines
SELECT * FROM digital_interactions_raw
UNION ALL
SELECT cells[1], cells[2], cells[3]::DATE, (cells[4] || '+00')::TIMESTAMPTZ, cells[5], cells[6], cells[7],
       cells[8]::INT, delivered_at, file_name
FROM loaded_lines WHERE feed = 'digital_interactions'
