-- uses: calls_with_failures
SELECT count(*) AS call_rows,
       count(*) FILTER (is_digital_leakage) AS leakage_rows,
       count(DISTINCT [call_id]) AS total_calls,
       count(DISTINCT [call_id]) FILTER (is_digital_leakage) AS leaked_calls,
       count(DISTINCT [call_id]) FILTER (prior_digital_attempt) AS flagged_calls,
       count(DISTINCT [call_id]) FILTER (prior_digital_attempt AND is_digital_leakage) AS flagged_and_leaked_calls
FROM calls_with_failures
