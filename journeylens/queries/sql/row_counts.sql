-- uses: ingestion_stats
SELECT table_name, total_records AS row_count FROM ingestion_stats
