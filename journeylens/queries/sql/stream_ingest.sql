-- uses: loaded_lines
SELECT cells[1] AS call_id, cells[2] AS member_id, cells[3]::DATE AS call_date,
       (cells[4] || '+00')::TIMESTAMPTZ AS call_timestamp, cells[5] AS call_topic,
       cells[6]::DOUBLE AS handle_time_minutes, cells[7] AS sentiment, cells[8]::BOOLEAN AS is_repeat_call,
       cells[9]::BOOLEAN AS prior_digital_attempt, cells[10]::BOOLEAN AS transferred, cells[11]::BOOLEAN AS resolved,
       delivered_at AS ingestion_timestamp, file_name AS source_file
FROM loaded_lines WHERE feed = 'call_center'
