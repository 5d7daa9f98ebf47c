WITH versions(feed, id, day, loaded_at) AS (
    SELECT 'claims', claim_id, claim_date, ingestion_timestamp FROM claims_raw
    UNION ALL SELECT 'call_center', call_id, call_date, ingestion_timestamp FROM call_center_raw
    UNION ALL SELECT 'digital_interactions', interaction_id, interaction_date, ingestion_timestamp
              FROM digital_interactions_raw
    UNION ALL SELECT 'surveys', survey_id, survey_date, ingestion_timestamp FROM surveys_raw
    UNION ALL SELECT 'pharmacy', rx_id, fill_date, ingestion_timestamp FROM pharmacy_raw
    UNION ALL SELECT 'enrollment', enrollment_id, enrollment_date, ingestion_timestamp FROM enrollment_raw
)
SELECT feed, count(*) AS dated_records, avg(delay) AS avg_delay_days, max(delay)::INT AS max_delay_days,
       100 * avg((delay > 1)::INT) AS late_pct, 100 * avg((delay > 7)::INT) AS stale_pct
FROM (SELECT feed, make_timestamp(epoch_us(min(loaded_at)))::DATE - min(day) AS delay
      FROM versions WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY feed, id)
GROUP BY feed
