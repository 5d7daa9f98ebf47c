-- uses: recent_leakage, executive_kpis
SELECT *, 100 * total_leakage / total_calls AS leakage_rate
FROM (SELECT sum(leakage_count)::BIGINT AS total_leakage, sum(total_cost) AS total_cost,
             avg(avg_handle_time) AS avg_handle_time,
             count(DISTINCT failed_interaction_type) AS unique_failure_types,
             count(DISTINCT call_topic) AS unique_call_topics,
             (SELECT sum(total_calls)::BIGINT FROM executive_kpis WHERE call_date >= DATE '2024-12-01')
                 AS total_calls
      FROM recent_leakage)
