-- uses: detect_repeat_calls
SELECT r.call_topic, count(*) FILTER (c.resolved) AS resolved_calls,
       count(*) FILTER (is_detected_repeat AND p.resolved) AS reopened_calls,
       100 * reopened_calls / nullif(resolved_calls, 0) AS reopened_pct,
       coalesce(sum(c.estimated_call_cost) FILTER (is_detected_repeat AND p.resolved), 0) AS follow_up_cost
FROM detect_repeat_calls r
JOIN current_calls c ON c.call_id IS NOT DISTINCT FROM r.call_id
LEFT JOIN current_calls p ON p.call_id IS NOT DISTINCT FROM r.previous_call_id
GROUP BY r.call_topic
