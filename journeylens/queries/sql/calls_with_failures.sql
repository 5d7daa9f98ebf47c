-- uses: current_calls, silver_digital_interactions
SELECT c.*,
       f.member_id IS NOT NULL AS is_digital_leakage,
       f.interaction_type AS failed_interaction_type,
       f.interaction_id AS failed_interaction_id,
       f.interaction_timestamp AS failed_at
FROM current_calls c
LEFT JOIN (FROM silver_digital_interactions WHERE is_failure) f
    ON f.member_id = c.member_id
    AND epoch_us(c.call_timestamp) - epoch_us(f.interaction_timestamp) BETWEEN 1 AND 86400000000
