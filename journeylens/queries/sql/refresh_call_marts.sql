-- uses: members_after_loading as members_raw, calls_after_loading as call_center_raw
-- uses: interactions_after_loading as digital_interactions_raw, digital_call_leakage, repeat_calls_analysis
SELECT 'digital_call_leakage' AS mart, call_date, call_topic, plan_type, segment, tenure_bucket,
       failed_interaction_type, leakage_count AS call_rows, unique_members, negative_sentiment_count AS negative_calls,
       NULL::BIGINT AS repeat_calls, avg_handle_time, total_cost, resolution_rate, cost_rank
FROM digital_call_leakage
UNION ALL
SELECT 'repeat_calls_analysis', call_date, call_topic, plan_type, segment, tenure_bucket, NULL, total_calls,
       unique_members, negative_calls, repeat_calls, avg_handle_time, total_cost, resolution_rate, NULL
FROM repeat_calls_analysis
