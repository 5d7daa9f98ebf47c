-- uses: timely_calls
WITH calls AS (
    SELECT DISTINCT call_id, member_id, call_topic, call_timestamp FROM timely_calls
    WHERE member_id IS NOT NULL AND call_topic IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(call_timestamp) - epoch_us(lag(call_timestamp) OVER (
        PARTITION BY member_id, call_topic ORDER BY call_timestamp)) AS gap
    FROM calls
)
SELECT member_id, call_topic, min(call_timestamp) AS first_call_at, max(call_timestamp) AS last_call_at,
       count(*) AS call_count, call_count > 1 AS is_repeat_demand
FROM (SELECT *, count(*) FILTER (gap > 7 * 86400000000) OVER (
          PARTITION BY member_id, call_topic ORDER BY call_timestamp) AS episode
      FROM gaps)
GROUP BY member_id, call_topic, episode
