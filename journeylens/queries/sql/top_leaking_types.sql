-- uses: recent_leakage
SELECT failed_interaction_type, sum(leakage_count)::BIGINT AS leakage_count, sum(total_cost) AS total_cost
FROM recent_leakage GROUP BY failed_interaction_type ORDER BY 2 DESC, 1 LIMIT 5
