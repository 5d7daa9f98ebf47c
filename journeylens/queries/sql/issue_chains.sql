-- uses: leakage_last_touch, detect_repeat_calls
WITH RECURSIVE calls AS (FROM leakage_last_touch WHERE call_id IS NOT NULL),
links(a, b) AS (
    SELECT call_id, previous_call_id FROM detect_repeat_calls
    WHERE is_detected_repeat AND call_id IS NOT NULL AND previous_call_id IS NOT NULL
    UNION
    SELECT call_id, min(call_id) OVER (PARTITION BY failed_interaction_id) FROM calls
    WHERE failed_interaction_id IS NOT NULL
), reached(call_id, other) AS (
    SELECT call_id, call_id FROM calls
    UNION
    SELECT b, other FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = call_id WHERE other < b
)
SELECT call_id, member_id, issue_id, count(*) OVER issue AS issue_calls,
       count(DISTINCT call_topic) OVER issue AS issue_topics, sum(estimated_call_cost) OVER issue AS issue_cost
FROM calls JOIN (SELECT call_id, min(other) AS issue_id FROM reached GROUP BY call_id) USING (call_id)
WINDOW issue AS (PARTITION BY issue_id)
