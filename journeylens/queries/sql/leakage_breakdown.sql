-- uses: calls_once
SELECT call_topic, plan_type, tenure_bucket, segment,
       grouping(call_topic, plan_type, tenure_bucket, segment)::INT AS rolled_up,
       count(*) AS total_calls, count(*) FILTER (is_digital_leakage) AS leaked_calls,
       100 * leaked_calls / total_calls AS leakage_pct,
       coalesce(sum(estimated_call_cost) FILTER (is_digital_leakage), 0) AS leaked_cost,
       count(DISTINCT member_id) FILTER (is_digital_leakage) AS leaked_members
FROM calls_once GROUP BY CUBE (call_topic, plan_type, tenure_bucket, segment) HAVING count(*) > 0
