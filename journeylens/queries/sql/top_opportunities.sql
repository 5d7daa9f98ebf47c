-- uses: calls_with_failures
SELECT row_number() OVER (ORDER BY avoidable DESC, call_topic NULLS FIRST)::INT AS opportunity_rank,
       call_topic, volume AS call_volume, avoidable AS avoidable_calls,
       100 * avoidable / volume AS avoidable_calls_pct,
       12.5::DOUBLE * avoidable AS estimated_savings,
       total_cost, avg_handle_time,
       100 * negative / volume AS negative_sentiment_pct,
       CASE WHEN older = 0 OR call_topic IS NULL THEN 0 WHEN recent > 0 THEN 100 * (recent - older) / older
       END AS trend_7d,
       CASE WHEN 10 * avoidable > 3 * volume THEN 'Digital' WHEN 10 * repeats > 3 * volume THEN 'Operations'
            ELSE 'Communications' END AS primary_lever
FROM (
    SELECT call_topic, count(*) AS volume,
           count(*) FILTER (is_digital_leakage) AS avoidable,
           count(*) FILTER (is_repeat_call) AS repeats,
           count(*) FILTER (sentiment_clean = 'negative') AS negative,
           count(*) FILTER (latest - call_date BETWEEN 0 AND 7) AS recent,
           count(*) FILTER (latest - call_date BETWEEN 8 AND 14) AS older,
           sum(estimated_call_cost) AS total_cost, avg(handle_time_minutes) AS avg_handle_time
    FROM (SELECT *, max(call_date) OVER () AS latest FROM calls_with_failures)
    GROUP BY call_topic)
QUALIFY opportunity_rank <= 20
