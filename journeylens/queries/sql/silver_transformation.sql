-- uses: silver_null_profile, ingestion_stats
SELECT replace(raw.table_name, '_raw', '_clean') AS table_name,
       'SUCCESS' AS status,
       total_records AS bronze_records,
       if(raw.table_name = 'call_center_raw', (SELECT count(*) FROM silver_call_center), distinct_ids)
           AS silver_records,
       (SELECT coalesce(sum(null_count), 0)::BIGINT FROM silver_null_profile p
        WHERE p.table_name = replace(raw.table_name, '_raw', '_clean')) AS null_cells
FROM ingestion_stats raw
