-- uses: timely_calls
SELECT to_timestamp(first_hour * 3600) AS window_start, to_timestamp((first_hour + 24) * 3600) AS window_end,
       count(*) AS total_calls, count(*) FILTER (repeated) AS repeat_calls,
       count(*) FILTER (negative) AS negative_calls,
       100 * repeat_calls / total_calls AS repeat_call_pct,
       100 * negative_calls / total_calls AS negative_emotion_pct,
       CASE WHEN round(repeat_call_pct, 6) > 25 THEN 'ALERT' WHEN round(repeat_call_pct, 6) > 20 THEN 'WATCH'
            ELSE 'GOOD' END AS repeat_status,
       CASE WHEN round(negative_emotion_pct, 6) > 35 THEN 'ALERT'
            WHEN round(negative_emotion_pct, 6) > 25 THEN 'WATCH' ELSE 'GOOD' END AS negative_status
FROM (SELECT floor(epoch(call_timestamp) / 3600) - unnest(range(24)) AS first_hour,
             bool_or(is_repeat_call) AS repeated, bool_or(lower(trim(sentiment, ' ')) = 'negative') AS negative
      FROM timely_calls GROUP BY call_id, call_timestamp)
GROUP BY first_hour
