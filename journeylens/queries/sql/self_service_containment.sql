-- uses: silver_digital_interactions, current_calls
SELECT interaction_type, count(*) AS attempts, count(*) FILTER (is_failure) AS failures,
       count(*) FILTER (is_failure AND called) AS failures_then_call,
       100 * failures_then_call / nullif(failures, 0) AS failure_to_call_pct,
       100 * (attempts - failures_then_call) / attempts AS containment_pct
FROM (SELECT *, EXISTS (
          FROM current_calls c
          WHERE c.member_id = d.member_id
            AND epoch_us(call_timestamp) - epoch_us(interaction_timestamp) BETWEEN 1 AND 86400000000) AS called
      FROM silver_digital_interactions d)
GROUP BY interaction_type
