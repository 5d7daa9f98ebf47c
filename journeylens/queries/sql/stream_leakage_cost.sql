-- uses: calls_once
SELECT call_date, call_topic, plan_type, tenure_bucket, segment, count(*) AS total_calls,
       count(*) FILTER (is_digital_leakage) AS leaked_calls, 100 * leaked_calls / total_calls AS leakage_pct,
       coalesce(sum(estimated_call_cost) FILTER (is_digital_leakage), 0) AS leaked_cost
FROM calls_once GROUP BY call_date, call_topic, plan_type, tenure_bucket, segment
