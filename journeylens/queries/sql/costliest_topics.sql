-- uses: calls_with_failures
SELECT call_topic, sum(estimated_call_cost) AS total_cost, count(*) AS call_count
FROM calls_with_failures GROUP BY call_topic ORDER BY round(total_cost, 6) DESC, call_topic NULLS FIRST LIMIT 10
