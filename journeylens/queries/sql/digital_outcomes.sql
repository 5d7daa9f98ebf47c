-- uses: silver_digital_interactions
SELECT interaction_type, outcome, count(*) AS interaction_count FROM silver_digital_interactions GROUP BY ALL
