-- uses: silver_call_center
SELECT call_date, nullif(plan_type, '') AS plan_type, count(*) AS row_count,
       count(*) FILTER (is_digital_leakage) AS leakage_rows, sum(estimated_call_cost) AS total_cost
FROM silver_call_center GROUP BY 1, 2
