-- uses: calls_once
SELECT call_day_of_week, call_hour, count(*) AS total_calls, count(*) FILTER (is_digital_leakage) AS leaked_calls,
       coalesce(sum(handle_time_minutes), 0) / 60 AS agent_hours,
       coalesce(sum(handle_time_minutes) FILTER (is_digital_leakage), 0) / 60 AS avoidable_agent_hours
FROM calls_once GROUP BY call_day_of_week, call_hour
