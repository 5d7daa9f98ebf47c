-- uses: silver_call_center
SELECT DISTINCT * EXCLUDE (failed_interaction_type) FROM silver_call_center
