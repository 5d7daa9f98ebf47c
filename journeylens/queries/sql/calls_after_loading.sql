-- uses: stream_ingest
SELECT * FROM call_center_raw UNION ALL SELECT * FROM stream_ingest
