-- uses: timely_calls, stream_dedup
SELECT c.*, interaction_id, interaction_timestamp, interaction_type AS failed_interaction_type,
       f.member_id IS NOT NULL AS is_digital_leakage
FROM (SELECT DISTINCT call_id, member_id, call_timestamp FROM timely_calls) c
LEFT JOIN (SELECT DISTINCT interaction_id, member_id, interaction_timestamp, interaction_type FROM stream_dedup
           WHERE lower(trim(outcome, ' ')) IN ('failure', 'abandoned')) f
    ON f.member_id = c.member_id
    AND epoch_us(call_timestamp) - epoch_us(interaction_timestamp) BETWEEN 1 AND 86400000000
