-- uses: recent_leakage
SELECT failed_interaction_type, call_topic, sum(leakage_count)::BIGINT AS leakage_count, sum(total_cost) AS total_cost
FROM recent_leakage GROUP BY failed_interaction_type, call_topic ORDER BY 3 DESC, 1, 2 NULLS FIRST LIMIT 10
