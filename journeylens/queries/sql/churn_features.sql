-- uses: member_events, silver_members
SELECT member_id, plan_type, segment, tenure_months,
       count(*) FILTER (event_type = 'digital') AS digital_events,
       count(*) FILTER (event_type = 'call') AS call_events,
       count(*) FILTER (event_type = 'digital' AND is_negative_event) AS digital_failures,
       count(*) FILTER (event_type = 'call' AND is_negative_event) AS negative_calls,
       count(*) FILTER (event_type = 'survey' AND is_negative_event) AS detractor_surveys,
       count(*) FILTER (event_type = 'claim' AND is_negative_event) AS denied_claims,
       count(*) FILTER (event_type = 'pharmacy' AND is_negative_event) AS denied_fills,
       count(event_type) AS total_events,
       count(*) FILTER (event_date >= DATE '2024-12-01') AS recent_events,
       (DATE '2024-12-31' - max(event_date))::INT AS days_since_last_event
FROM silver_members
LEFT JOIN (SELECT DISTINCT *, make_timestamp(epoch_us(event_timestamp))::DATE AS event_date
           FROM member_events WHERE event_date <= DATE '2024-12-31') USING (member_id)
WHERE member_id IS NOT NULL
GROUP BY member_id, plan_type, segment, tenure_months
