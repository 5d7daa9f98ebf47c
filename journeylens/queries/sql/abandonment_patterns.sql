-- uses: member_journey_timeline
WITH recent AS (FROM member_journey_timeline WHERE event_date >= DATE '2024-12-01')
SELECT a.event_subtype AS abandoned_journey, c.event_subtype AS call_topic, count(*) AS occurrence_count,
       avg((floor(epoch(c.event_timestamp)) - floor(epoch(a.event_timestamp))) / 60) AS avg_minutes,
       count(DISTINCT member_id) AS unique_members
FROM recent a JOIN recent c USING (member_id)
WHERE a.event_type = 'digital' AND a.event_outcome = 'abandoned' AND c.event_type = 'call'
  AND epoch_us(c.event_timestamp) - epoch_us(a.event_timestamp) BETWEEN 1 AND 7200000000
GROUP BY a.event_subtype, c.event_subtype
HAVING count(*) >= 10
