-- uses: member_events, silver_members
WITH RECURSIVE setbacks AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS places,
           row_number() OVER (PARTITION BY member_id ORDER BY event_timestamp, event_type, source_id NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM member_events WHERE is_negative_event AND event_timestamp IS NOT NULL)
    JOIN silver_members USING (member_id)
), chosen(member_id, trigger_no, place, triggered_at) AS (
    SELECT member_id, 1, place, event_timestamp FROM setbacks WHERE place = 1
    UNION ALL
    SELECT member_id, trigger_no + 1, min(s.place), min(event_timestamp)
    FROM chosen JOIN setbacks s USING (member_id)
    WHERE epoch_us(event_timestamp) - epoch_us(triggered_at) > 7 * 86400000000
    GROUP BY member_id, trigger_no
)
SELECT member_id, trigger_no, event_timestamp, event_type, event_subtype, source_id, plan_type, segment,
       coalesce(lead(place) OVER (PARTITION BY member_id ORDER BY place), places + 1) - place - 1 AS suppressed_events
FROM chosen JOIN setbacks USING (member_id, place)
