-- uses: leakage_last_touch
WITH errors AS (
    SELECT interaction_type,
           coalesce(nullif(trim(regexp_replace(failure_reason, '(?s)[:\r\n].*', ''), ' '), ''),
                    if(outcome_clean = 'abandoned', '(abandoned)', '(no reason given)')) AS error,
           count(*) AS failures, coalesce(sum(calls), 0)::BIGINT AS leaked_calls, coalesce(sum(cost), 0) AS call_cost
    FROM silver_digital_interactions
    LEFT JOIN (SELECT failed_interaction_id, count(*) AS calls, sum(estimated_call_cost) AS cost
               FROM leakage_last_touch WHERE is_digital_leakage GROUP BY 1)
        ON failed_interaction_id IS NOT DISTINCT FROM interaction_id
    WHERE is_failure
    GROUP BY 1, 2
)
SELECT *, call_cost / failures AS cost_per_failure,
       100 * call_cost / nullif(sum(call_cost) OVER (PARTITION BY interaction_type), 0) AS journey_cost_pct,
       (row_number() OVER (PARTITION BY interaction_type ORDER BY round(call_cost, 6) DESC, error))::INT
           AS rank_in_journey
FROM errors
