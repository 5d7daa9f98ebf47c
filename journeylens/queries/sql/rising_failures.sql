-- uses: leakage_last_touch, silver_members
SELECT interaction_type, plan_type, segment,
       count(*) FILTER (interaction_date >= DATE '2024-12-25') AS recent_failures,
       count(*) FILTER (interaction_date < DATE '2024-12-25') AS prior_failures,
       100 * (recent_failures - prior_failures) / nullif(prior_failures, 0) AS increase_pct,
       round(coalesce(sum(if(interaction_date >= DATE '2024-12-25', cost, -cost)), 0), 6) AS incremental_call_cost
FROM silver_digital_interactions
JOIN silver_members USING (member_id)
LEFT JOIN (SELECT failed_interaction_id AS interaction_id, sum(estimated_call_cost) AS cost
           FROM leakage_last_touch GROUP BY 1) USING (interaction_id)
WHERE is_failure AND interaction_date BETWEEN DATE '2024-12-18' AND DATE '2024-12-31'
  AND interaction_id || interaction_type || plan_type || segment IS NOT NULL
GROUP BY interaction_type, plan_type, segment
HAVING increase_pct > 10
