-- uses: calls_once
SELECT * EXCLUDE (span),
       reduction_pct / 100 * (addressable_cost - 0.25 * (avoidable_calls + repeat_calls)) AS net_savings,
       net_savings * 365 / span AS annual_savings
FROM (SELECT call_topic, unnest([5, 10]) AS reduction_pct,
             count(*) FILTER (is_digital_leakage) AS avoidable_calls,
             count(*) FILTER (is_repeat_call AND NOT is_digital_leakage) AS repeat_calls,
             coalesce(sum(estimated_call_cost) FILTER (is_digital_leakage OR is_repeat_call), 0) AS addressable_cost,
             (SELECT max(call_date) - min(call_date) + 1 FROM calls_once) AS span
      FROM calls_once GROUP BY call_topic)
