-- uses: member_journey_timeline
SELECT member_id, event_sequence, event_type, event_timestamp, event_outcome
FROM member_journey_timeline WHERE member_id = 'M00000042' AND event_sequence <= 50
