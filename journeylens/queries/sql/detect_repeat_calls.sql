-- uses: current_calls
SELECT call_id, member_id, call_topic, call_timestamp, is_repeat_call,
       (row_number() OVER thread)::INT AS call_sequence,
       lag(call_id) OVER thread AS previous_call_id,
       (floor(epoch(call_timestamp)) - floor(epoch(lag(call_timestamp) OVER thread))) / 3600 AS hours_since_previous,
       (hours_since_previous <= 168) IS TRUE AS is_detected_repeat
FROM current_calls
WHERE member_id IS NOT NULL AND call_topic IS NOT NULL AND call_timestamp IS NOT NULL
WINDOW thread AS (PARTITION BY member_id, call_topic ORDER BY call_timestamp, call_id NULLS FIRST)
UNION ALL
SELECT call_id, member_id, call_topic, call_timestamp, is_repeat_call, NULL, NULL, NULL, false
FROM current_calls WHERE member_id IS NULL OR call_topic IS NULL OR call_timestamp IS NULL
