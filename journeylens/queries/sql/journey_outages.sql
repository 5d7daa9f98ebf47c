-- uses: silver_digital_interactions, leakage_last_touch
WITH credited AS (
    SELECT failed_interaction_id, count(*) AS calls, sum(estimated_call_cost) AS cost
    FROM leakage_last_touch WHERE is_digital_leakage GROUP BY failed_interaction_id
), daily AS (
    SELECT interaction_type, interaction_date, count(*) AS attempts, count(*) FILTER (is_failure) AS failures,
           coalesce(sum(calls), 0)::BIGINT AS leaked_calls, coalesce(sum(cost), 0) AS call_cost
    FROM silver_digital_interactions LEFT JOIN credited ON interaction_id IS NOT DISTINCT FROM failed_interaction_id
    WHERE interaction_type IS NOT NULL AND interaction_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.attempts) AS usual_attempts, sum(b.failures) AS usual_failures
    FROM daily d JOIN daily b
        ON d.interaction_type = b.interaction_type AND d.interaction_date - b.interaction_date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT interaction_type, interaction_date, attempts, failures, leaked_calls, call_cost,
       100 * failures / attempts AS failure_pct, 100 * usual_failures / usual_attempts AS usual_failure_pct,
       (failure_pct - usual_failure_pct) / 100
           / nullif(sqrt(pooled * (1 - pooled) * (1 / attempts + 1 / usual_attempts)), 0) AS z_score
FROM (SELECT *, (failures + usual_failures) / (attempts + usual_attempts) AS pooled FROM compared)
WHERE 2 * failures * usual_attempts >= 3 * usual_failures * attempts AND round(z_score, 6) > 5
