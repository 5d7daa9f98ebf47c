-- uses: timely_calls, stream_dedup
WITH events(signal, subject, happened_at, is_bad) AS (
    SELECT 'journey_failures', interaction_type, interaction_timestamp,
           bool_or(lower(trim(outcome, ' ')) IN ('failure', 'abandoned'))
    FROM stream_dedup GROUP BY interaction_id, interaction_timestamp, interaction_type
    UNION ALL
    SELECT 'repeat_demand', call_topic, call_timestamp, bool_or(is_repeat_call)
    FROM timely_calls GROUP BY call_id, call_timestamp, call_topic
), hours AS (
    SELECT signal, subject, floor(epoch(happened_at) / 3600) AS hour_no, count(*) AS n, count(*) FILTER (is_bad) AS bad
    FROM events WHERE subject IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT h.*, sum(b.n) AS usual_n, sum(b.bad) AS usual_bad
    FROM hours h LEFT JOIN hours b
        ON h.signal = b.signal AND h.subject = b.subject AND b.hour_no BETWEEN h.hour_no - 168 AND h.hour_no - 1
    GROUP BY ALL
)
SELECT signal, subject, to_timestamp(hour_no * 3600) AS window_start, n AS event_count, bad AS bad_events,
       100 * bad / n AS bad_pct, coalesce(usual_n, 0)::BIGINT AS baseline_events,
       100 * usual_bad / usual_n AS baseline_pct,
       (bad >= 5 AND round(bad_pct - baseline_pct, 6) > 20
        AND round((bad_pct - baseline_pct) / 100
                  / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / usual_n)), 0), 6) > 4) IS TRUE AS is_alert
FROM (SELECT *, (bad + usual_bad) / (n + usual_n) AS pooled FROM compared)
