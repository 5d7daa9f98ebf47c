-- uses: raw_ids, feed_columns
SELECT feed || '_raw' AS table_name,
       count(ingestion_timestamp) AS total_records,
       count(DISTINCT ingestion_timestamp) AS ingestion_batches,
       count(DISTINCT [id]) FILTER (ingestion_timestamp IS NOT NULL) AS distinct_ids,
       total_records - distinct_ids AS superseded_records,
       max(ingestion_timestamp) AS last_ingestion
FROM (SELECT DISTINCT feed FROM feed_columns) LEFT JOIN raw_ids USING (feed)
GROUP BY feed
