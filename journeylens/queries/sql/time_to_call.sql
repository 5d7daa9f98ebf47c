-- uses: leakage_last_touch
SELECT failed_interaction_type, count(*) AS leaked_calls, avg(minutes_since_failure) AS avg_minutes,
       100 * avg((minutes_since_failure <= 60)::INT) AS within_1h_pct,
       100 * avg((minutes_since_failure <= 120)::INT) AS within_2h_pct,
       100 * avg((minutes_since_failure <= 360)::INT) AS within_6h_pct,
       100 * avg((minutes_since_failure <= 720)::INT) AS within_12h_pct
FROM leakage_last_touch WHERE is_digital_leakage GROUP BY failed_interaction_type
