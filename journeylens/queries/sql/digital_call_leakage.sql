-- uses: silver_call_center
SELECT call_date, call_topic, plan_type, segment, tenure_bucket, failed_interaction_type,
       count(*) AS leakage_count,
       avg(handle_time_minutes) AS avg_handle_time,
       sum(estimated_call_cost) AS total_cost,
       count(DISTINCT member_id) AS unique_members,
       count(*) FILTER (sentiment_clean = 'negative') AS negative_sentiment_count,
       count(*) FILTER (resolved) AS resolved_count,
       total_cost / leakage_count AS avg_cost_per_call,
       100 * negative_sentiment_count / leakage_count AS negative_sentiment_pct,
       100 * resolved_count / leakage_count AS resolution_rate,
       row_number() OVER (
           ORDER BY round(total_cost, 6) DESC, call_date NULLS FIRST, call_topic NULLS FIRST, plan_type NULLS FIRST,
                    segment NULLS FIRST, tenure_bucket NULLS FIRST, failed_interaction_type NULLS FIRST
       )::INT AS cost_rank,
       strftime(call_date, '%Y-%m') AS year_month
FROM silver_call_center
WHERE is_digital_leakage
GROUP BY call_date, call_topic, plan_type, segment, tenure_bucket, failed_interaction_type
