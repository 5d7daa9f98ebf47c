-- uses: abandonment_patterns
SELECT abandoned_journey, call_topic, occurrence_count,
       round(avg_minutes::DECIMAL(38, 6), 1)::DOUBLE AS avg_time_to_call_minutes, unique_members
FROM abandonment_patterns
ORDER BY occurrence_count DESC, abandoned_journey NULLS FIRST, call_topic NULLS FIRST
LIMIT 15
