-- uses: member_events
WITH events AS (
    SELECT DISTINCT *, epoch_us(event_timestamp) + if(event_type IN ('call', 'digital'), 0, 86399999999) AS moment
    FROM member_events WHERE member_id IS NOT NULL AND event_timestamp IS NOT NULL
), steps AS (
    SELECT event_type, lag(event_type) OVER journey AS from_channel,
           (lag(is_negative_event) OVER journey) IS TRUE AS after_bad_experience,
           (moment // 1000000 - lag(moment) OVER journey // 1000000) / 3600 AS hours
    FROM events
    WINDOW journey AS (PARTITION BY member_id ORDER BY moment, event_type, source_id NULLS FIRST)
)
SELECT from_channel, after_bad_experience, event_type AS to_channel, count(*) AS transitions, avg(hours) AS avg_hours,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_channel, after_bad_experience) AS share_pct
FROM steps
WHERE hours <= 168
GROUP BY from_channel, after_bad_experience, event_type
