-- uses: current_calls
WITH enrolled AS (
    SELECT *, EXISTS (
        FROM current_calls c
        WHERE c.member_id = a.member_id
          AND epoch_us(call_timestamp) - epoch_us(assigned_at) BETWEEN 1 AND 30 * 86400000000) AS called
    FROM experiment_assignments a
    WHERE member_id IS NOT NULL AND arm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, member_id ORDER BY assigned_at, assignment_id) = 1
), arms AS (
    SELECT experiment, arm, count(*) AS member_count, count(*) FILTER (called) AS callers,
           callers / member_count AS call_rate
    FROM enrolled GROUP BY experiment, arm
)
SELECT * EXCLUDE (pooled)
FROM (SELECT a.*, 100 * (a.call_rate / nullif(c.call_rate, 0) - 1) AS lift_pct,
             (a.callers + c.callers) / (a.member_count + c.member_count) AS pooled,
             (a.call_rate - c.call_rate)
                 / nullif(sqrt(pooled * (1 - pooled) * (1 / a.member_count + 1 / c.member_count)), 0) AS z_score,
             abs(z_score) > 1.96 AS is_significant
      FROM arms a LEFT JOIN arms c ON c.experiment = a.experiment AND c.arm = 'control' AND a.arm <> 'control')
