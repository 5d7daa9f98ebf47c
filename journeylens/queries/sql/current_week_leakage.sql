-- uses: digital_call_leakage
SELECT call_topic, plan_type, sum(leakage_count)::BIGINT AS total_leakage, sum(total_cost) AS total_cost,
       avg(avg_handle_time) AS avg_handle_time
FROM digital_call_leakage WHERE call_date >= DATE '2024-12-24' GROUP BY call_topic, plan_type
