-- uses: member_events, silver_members
SELECT e.* EXCLUDE (source_id), plan_type, segment, tenure_bucket, age_group, state,
       (row_number() OVER journey)::INT AS event_sequence,
       (floor(epoch(event_timestamp)) - floor(epoch(lag(event_timestamp) OVER journey))) / 3600
           AS time_since_last_event_hours,
       make_timestamp(epoch_us(event_timestamp))::DATE AS event_date
FROM member_events e JOIN silver_members USING (member_id)
WINDOW journey AS (PARTITION BY member_id ORDER BY event_timestamp NULLS FIRST, event_type, source_id NULLS FIRST)
