-- uses: current_calls
SELECT call_id, member_id, coalesce(c.call_topic, 'unknown') AS call_topic,
       coalesce(c.handle_time_minutes, avg(c.handle_time_minutes) OVER (), 0) AS handle_time_minutes,
       coalesce(c.sentiment, 'unknown') AS sentiment, c.is_repeat_call IS TRUE AS is_repeat_call,
       c.prior_digital_attempt IS TRUE AS prior_digital_attempt, c.transferred IS TRUE AS transferred,
       c.resolved IS TRUE AS resolved,
       (c.call_topic IS NULL)::INT + (c.handle_time_minutes IS NULL)::INT + (c.sentiment IS NULL)::INT
           + (c.is_repeat_call IS NULL)::INT + (c.prior_digital_attempt IS NULL)::INT
           + (c.transferred IS NULL)::INT + (c.resolved IS NULL)::INT AS filled_count
FROM current_calls c
