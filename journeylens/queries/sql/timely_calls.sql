SELECT * FROM call_center_raw
WHERE epoch_us(ingestion_timestamp) - epoch_us(call_timestamp) BETWEEN 0 AND 7 * 86400000000
