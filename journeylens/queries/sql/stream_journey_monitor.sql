WITH online AS (
    SELECT member_id, interaction_timestamp AS happened, interaction_type,
           lower(trim(outcome, ' ')) IN ('failure', 'abandoned') AS failed,
           lower(trim(outcome, ' ')) = 'success' AS succeeded
    FROM digital_interactions_raw WHERE interaction_timestamp IS NOT NULL
), portal AS (
    SELECT member_id, max(happened) FILTER (failed) AS last_failure_at,
           first(interaction_type ORDER BY happened DESC, interaction_type DESC) FILTER (failed)
               AS last_failed_journey,
           max(happened) FILTER (succeeded) AS last_success_at
    FROM online GROUP BY member_id
), phone AS (
    SELECT member_id, max(call_timestamp) AS last_call_at
    FROM call_center_raw WHERE call_timestamp IS NOT NULL GROUP BY member_id
), fills AS (
    SELECT member_id, max(fill_date) FILTER (denied_flag) AS last_denied_fill
    FROM pharmacy_raw WHERE fill_date IS NOT NULL GROUP BY member_id
)
SELECT *, CASE WHEN last_failure_at IS NULL THEN 'ok' WHEN last_call_at > last_failure_at THEN 'called'
               WHEN last_success_at > last_failure_at THEN 'recovered' ELSE 'stuck' END AS journey_status
FROM portal FULL JOIN phone USING (member_id) FULL JOIN fills USING (member_id)
WHERE member_id IS NOT NULL
