-- uses: calls_with_failures
SELECT call_id, member_id, call_date, call_timestamp, call_topic, is_digital_leakage,
       count(failed_at) OVER (PARTITION BY call_id) AS failures_in_window,
       failed_interaction_id, failed_interaction_type,
       (floor(epoch(call_timestamp)) - floor(epoch(failed_at))) / 60 AS minutes_since_failure, estimated_call_cost
FROM calls_with_failures
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY failed_at DESC, failed_interaction_id DESC) = 1
