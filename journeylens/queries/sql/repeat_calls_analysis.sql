-- uses: silver_call_center
SELECT call_date, call_topic, plan_type, segment, tenure_bucket,
       count(*) AS total_calls,
       count(*) FILTER (is_repeat_call) AS repeat_calls,
       count(DISTINCT member_id) AS unique_members,
       count(*) FILTER (sentiment_clean = 'negative') AS negative_calls,
       count(*) FILTER (sentiment_clean = 'positive') AS positive_calls,
       avg(handle_time_minutes) AS avg_handle_time,
       sum(estimated_call_cost) AS total_cost,
       count(*) FILTER (transferred) AS transferred_calls,
       count(*) FILTER (NOT resolved) AS unresolved_calls,
       100 * repeat_calls / total_calls AS repeat_call_rate,
       100 * negative_calls / total_calls AS negative_sentiment_pct,
       total_calls / nullif(unique_members, 0) AS avg_calls_per_member,
       100 * transferred_calls / total_calls AS transfer_rate,
       100 * (total_calls - unresolved_calls) / total_calls AS resolution_rate,
       strftime(call_date, '%Y-%m') AS year_month
FROM silver_call_center
GROUP BY call_date, call_topic, plan_type, segment, tenure_bucket
