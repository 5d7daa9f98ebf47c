-- uses: member_events
WITH events AS (SELECT DISTINCT * FROM member_events)
SELECT event_type, event_subtype, count(*) AS denials, count(hours) AS denials_then_call,
       sum(pairs)::BIGINT AS call_pairs, avg(hours) AS avg_hours_to_first_call
FROM (SELECT d.event_type, d.event_subtype, d.source_id, count(c.event_type) AS pairs,
             min(floor(epoch(c.event_timestamp)) - epoch(d.event_timestamp)) / 3600 AS hours
      FROM (FROM events WHERE event_type IN ('claim', 'pharmacy') AND is_negative_event) d
      LEFT JOIN (FROM events WHERE event_type = 'call') c
          ON c.member_id = d.member_id
          AND epoch_us(c.event_timestamp) - epoch_us(d.event_timestamp) BETWEEN 1 AND 7 * 86400000000
      GROUP BY 1, 2, 3)
GROUP BY event_type, event_subtype
