-- uses: digital_call_leakage
SELECT * FROM digital_call_leakage WHERE call_date >= DATE '2024-12-01' AND failed_interaction_type IS NOT NULL
