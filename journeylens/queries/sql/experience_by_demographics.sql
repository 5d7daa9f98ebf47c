-- uses: calls_once, silver_claims, silver_pharmacy, silver_surveys
WITH facts AS (
    SELECT member_id, (sentiment_clean = 'negative') IS TRUE AS negative, is_repeat_call IS TRUE AS repeated,
           is_digital_leakage AS leaked, estimated_call_cost AS cost
    FROM calls_once
    UNION ALL BY NAME SELECT member_id, is_failure IS TRUE AS failed FROM silver_digital_interactions
    UNION ALL BY NAME SELECT member_id, (status = 'Denied') IS TRUE AS claim_denied FROM silver_claims
    UNION ALL BY NAME SELECT member_id, denied_flag IS TRUE AS fill_denied FROM silver_pharmacy
    UNION ALL BY NAME SELECT member_id, nps_score FROM silver_surveys WHERE nps_score BETWEEN 0 AND 10
)
SELECT age_group, state, grouping(age_group, state)::INT AS rolled_up, count(DISTINCT member_id) AS member_count,
       count(leaked) AS total_calls, 100 * avg(negative::INT) AS negative_pct, 100 * avg(repeated::INT) AS repeat_pct,
       100 * avg(leaked::INT) AS leakage_pct, coalesce(sum(cost), 0) / member_count AS call_cost_per_member,
       100 * avg(failed::INT) AS digital_failure_pct, 100 * avg(claim_denied::INT) AS claim_denial_pct,
       100 * avg(fill_denied::INT) AS fill_denial_pct, avg(nps_score) AS avg_nps
FROM silver_members LEFT JOIN facts USING (member_id)
WHERE member_id IS NOT NULL
GROUP BY CUBE (age_group, state) HAVING count(*) > 0
