-- uses: calls_with_failures
WITH phone AS (
    SELECT call_date, count(*) AS total_calls,
           count(*) FILTER (is_repeat_call) AS repeat_calls,
           count(*) FILTER (sentiment_clean = 'negative') AS negative_emotion_calls,
           avg(handle_time_minutes) AS avg_handle_time,
           sum(estimated_call_cost) AS estimated_daily_call_cost,
           count(*) FILTER (is_digital_leakage) AS digital_leakage_calls,
           count(DISTINCT member_id) AS unique_calling_members
    FROM calls_with_failures GROUP BY call_date
), portal AS (
    SELECT interaction_date AS call_date, count(*) AS total_digital_interactions,
           count(*) FILTER (outcome_clean = 'success') AS successful_digital,
           count(*) FILTER (is_failure) AS failed_digital
    FROM silver_digital_interactions GROUP BY interaction_date
), busiest AS (
    SELECT call_date, coalesce(string_agg(call_topic, ', ' ORDER BY place), '') AS top_3_topics
    FROM (SELECT call_date, call_topic,
                 row_number() OVER (PARTITION BY call_date ORDER BY count(*) DESC, call_topic NULLS FIRST) AS place
          FROM calls_with_failures GROUP BY call_date, call_topic)
    WHERE place <= 3 GROUP BY call_date
)
SELECT phone.*, portal.* EXCLUDE (call_date),
       100 * repeat_calls / total_calls AS repeat_call_pct,
       100 * negative_emotion_calls / total_calls AS negative_emotion_pct,
       100 * successful_digital / total_digital_interactions AS digital_success_rate,
       100 * digital_leakage_calls / total_calls AS digital_leakage_rate,
       top_3_topics, strftime(call_date, '%Y-%m') AS year_month, dayname(call_date) AS day_of_week,
       avg(total_calls) OVER last_seven AS avg_calls_7day,
       avg(estimated_daily_call_cost) OVER last_seven AS avg_cost_7day
FROM phone LEFT JOIN portal USING (call_date) LEFT JOIN busiest USING (call_date)
WINDOW last_seven AS (ORDER BY call_date NULLS FIRST ROWS 6 PRECEDING)
