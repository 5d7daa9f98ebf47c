-- uses: calls_once
SELECT * EXCLUDE (repeat_cost), repeat_rate / overall_repeat_rate AS lift, repeat_cost
FROM (SELECT call_topic, plan_type, segment, count(*) AS total_calls,
             count(*) FILTER (is_repeat_call) AS repeat_calls, 100 * repeat_calls / total_calls AS repeat_rate,
             (SELECT 100 * count(*) FILTER (is_repeat_call) / count(*) FROM calls_once) AS overall_repeat_rate,
             coalesce(sum(estimated_call_cost) FILTER (is_repeat_call), 0) AS repeat_cost
      FROM calls_once GROUP BY call_topic, plan_type, segment)
WHERE total_calls >= 10 AND repeat_rate > overall_repeat_rate
