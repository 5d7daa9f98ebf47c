-- uses: loaded_lines
SELECT cells[1] AS claim_id, cells[2] AS member_id, cells[3]::DATE AS claim_date, cells[4] AS claim_type,
       cells[5]::DOUBLE AS claim_amount, cells[6] AS status, cells[7]::INT AS approval_time_days,
       cells[8] AS denial_reason, delivered_at AS ingestion_timestamp, file_name AS source_file
FROM loaded_lines WHERE feed = 'claims'
