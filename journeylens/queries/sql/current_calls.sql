SELECT *, lower(trim(sentiment, ' ')) AS sentiment_clean, 12.5 + 0.75 * handle_time_minutes AS estimated_call_cost
FROM call_center_raw
QUALIFY row_number() OVER (
    PARTITION BY call_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, call_date DESC, call_timestamp DESC, call_topic DESC,
             handle_time_minutes DESC, sentiment DESC, is_repeat_call DESC, prior_digital_attempt DESC,
             transferred DESC, resolved DESC, source_file DESC) = 1
