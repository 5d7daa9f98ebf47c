-- uses: abandonment_patterns
SELECT * EXCLUDE (unique_members)
FROM abandonment_patterns
ORDER BY occurrence_count DESC, abandoned_journey NULLS FIRST, call_topic NULLS FIRST
LIMIT 10
