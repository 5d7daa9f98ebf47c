SELECT *,
       lower(trim(outcome, ' ')) AS outcome_clean,
       outcome_clean IN ('failure', 'abandoned') AS is_failure,
       CASE WHEN session_duration_seconds < 60 THEN 'Quick (<1 min)'
            WHEN session_duration_seconds < 300 THEN 'Normal (1-5 min)'
            WHEN session_duration_seconds < 600 THEN 'Long (5-10 min)'
            ELSE 'Very Long (>10 min)' END AS session_category,
       interaction_type IN ('bill_pay', 'id_card_download', 'claims_check') AS is_high_value_interaction,
       hour(make_timestamp(epoch_us(interaction_timestamp)))::INT AS interaction_hour,
       (dayofweek(interaction_date) + 1)::INT AS interaction_day_of_week
FROM digital_interactions_raw
QUALIFY row_number() OVER (
    PARTITION BY interaction_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, interaction_date DESC, interaction_timestamp DESC,
             interaction_type DESC, outcome DESC, failure_reason DESC, session_duration_seconds DESC,
             source_file DESC) = 1
