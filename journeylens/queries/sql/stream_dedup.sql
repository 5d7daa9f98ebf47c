SELECT DISTINCT * EXCLUDE (ingestion_timestamp, source_file) FROM digital_interactions_raw
WHERE epoch_us(ingestion_timestamp) - epoch_us(interaction_timestamp) BETWEEN 0 AND 7 * 86400000000
