-- uses: silver_digital_interactions, silver_members
SELECT interaction_type,
       count(*) FILTER (tenure_bucket = '0-6 months') AS new_attempts,
       count(*) FILTER (tenure_bucket = '0-6 months' AND is_failure) AS new_failures,
       count(*) FILTER (tenure_bucket = '3+ years') AS tenured_attempts,
       count(*) FILTER (tenure_bucket = '3+ years' AND is_failure) AS tenured_failures,
       100 * new_failures / nullif(new_attempts, 0) AS new_failure_pct,
       100 * tenured_failures / nullif(tenured_attempts, 0) AS tenured_failure_pct,
       round(new_failure_pct - tenured_failure_pct, 6) AS failure_gap
FROM silver_digital_interactions JOIN silver_members USING (member_id)
WHERE tenure_bucket IN ('0-6 months', '3+ years')
GROUP BY interaction_type
