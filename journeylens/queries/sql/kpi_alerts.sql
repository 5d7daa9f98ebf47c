-- uses: executive_kpis
WITH limits(metric, direction, alert, watch) AS (
    VALUES ('repeat_call_pct', 1, 25, 20), ('negative_emotion_pct', 1, 35, 25), ('digital_success_rate', -1, 70, 80),
           ('avg_handle_time', 1, 15, 12), ('digital_leakage_rate', 1, 45, 35), ('cost_trend_pct', 1, 10, NULL)
), days AS (
    SELECT call_date, repeat_call_pct, negative_emotion_pct, digital_success_rate, avg_handle_time,
           digital_leakage_rate, 100 * (estimated_daily_call_cost / nullif(avg_cost_7day, 0) - 1) AS cost_trend_pct
    FROM executive_kpis WHERE call_date IS NOT NULL
)
SELECT call_date, metric, round(measured, 6) AS metric_value,
       CASE WHEN direction * (metric_value - alert) > 0 THEN 'ALERT'
            WHEN direction * (metric_value - watch) > 0 THEN 'WATCH'
            WHEN metric_value IS NOT NULL THEN 'GOOD' END AS status
FROM days UNPIVOT INCLUDE NULLS (measured FOR metric IN (COLUMNS(* EXCLUDE (call_date))))
JOIN limits USING (metric)
