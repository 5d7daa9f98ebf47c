-- uses: calls_once
WITH steps(member_id, happened_at, is_online, id, step, is_failure, leaked, cost) AS (
    SELECT member_id, interaction_timestamp, true, interaction_id, interaction_type, is_failure, false, 0.25::DOUBLE
    FROM silver_digital_interactions
    UNION ALL
    SELECT member_id, call_timestamp, false, call_id, call_topic, NULL, is_digital_leakage, estimated_call_cost
    FROM calls_once
), placed AS (
    SELECT *, row_number() OVER w AS place, lag(is_online) OVER w AS was_online,
           (epoch_us(happened_at) - epoch_us(lag(happened_at) OVER w) <= 86400000000) IS NOT TRUE AS opens
    FROM steps WHERE member_id IS NOT NULL AND happened_at IS NOT NULL
    WINDOW w AS (PARTITION BY member_id ORDER BY happened_at, is_online, id NULLS FIRST)
)
SELECT member_id, journey_no, min(happened_at) AS started_at, max(happened_at) AS ended_at,
       first(step ORDER BY place) AS first_step, last(step ORDER BY place) AS last_step,
       count(*) FILTER (is_online) AS digital_attempts, count(*) FILTER (is_failure) AS digital_failures,
       count(*) FILTER (NOT is_online) AS call_count,
       count(*) FILTER (NOT opens AND is_online <> was_online) AS channel_switches,
       CASE WHEN bool_or(leaked) THEN 'leaked' WHEN call_count > 0 THEN 'called'
            WHEN last(is_failure ORDER BY place) THEN 'gave_up' ELSE 'self_served' END AS journey_outcome,
       coalesce(sum(cost), 0) AS journey_cost
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY member_id ORDER BY place))::INT AS journey_no FROM placed)
GROUP BY member_id, journey_no
