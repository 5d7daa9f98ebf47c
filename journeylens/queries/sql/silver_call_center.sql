-- uses: calls_with_failures, silver_members
SELECT call_id, c.member_id, call_date, call_timestamp, call_topic, handle_time_minutes, sentiment, is_repeat_call,
       prior_digital_attempt, transferred, resolved, c.ingestion_timestamp, c.source_file,
       plan_type, segment, tenure_bucket, sentiment_clean,
       CASE WHEN handle_time_minutes < 5 THEN 'Quick (<5 min)' WHEN handle_time_minutes < 10 THEN 'Normal (5-10 min)'
            WHEN handle_time_minutes < 20 THEN 'Long (10-20 min)' ELSE 'Very Long (>20 min)'
       END AS handle_time_category,
       handle_time_minutes > 20 OR sentiment_clean = 'negative' OR is_repeat_call AS is_high_cost_call,
       hour(make_timestamp(epoch_us(call_timestamp)))::INT AS call_hour,
       (dayofweek(call_date) + 1)::INT AS call_day_of_week,
       is_digital_leakage, failed_interaction_type, estimated_call_cost
FROM calls_with_failures c LEFT JOIN silver_members USING (member_id)
