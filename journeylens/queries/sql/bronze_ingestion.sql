-- uses: loaded_lines, raw_ids
SELECT feed, 'SUCCESS' AS status, count(cells) AS loaded_records,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS loaded_null_cells,
       count(delivered_at) AS total_records, count(DISTINCT delivered_at) AS ingestion_batches
FROM (SELECT DISTINCT feed FROM feed_columns)
LEFT JOIN (SELECT feed, delivered_at, cells FROM loaded_lines
           UNION ALL SELECT feed, ingestion_timestamp, NULL FROM raw_ids) USING (feed)
GROUP BY feed
