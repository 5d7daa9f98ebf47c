-- uses: executive_kpis
SELECT * REPLACE (avg(total_calls) OVER week AS avg_calls_7day,
                  avg(estimated_daily_call_cost) OVER week AS avg_cost_7day),
       CASE WHEN round(repeat_call_pct, 6) > 25 THEN 'ALERT' WHEN round(repeat_call_pct, 6) > 20 THEN 'WATCH'
            ELSE 'GOOD' END AS repeat_status,
       CASE WHEN round(negative_emotion_pct, 6) > 35 THEN 'ALERT'
            WHEN round(negative_emotion_pct, 6) > 25 THEN 'WATCH' ELSE 'GOOD' END AS negative_status,
       CASE WHEN round(digital_success_rate, 6) < 70 THEN 'ALERT'
            WHEN round(digital_success_rate, 6) < 80 THEN 'WATCH'
            WHEN digital_success_rate IS NOT NULL THEN 'GOOD' END AS digital_status
FROM executive_kpis
WINDOW week AS (ORDER BY call_date NULLS FIRST RANGE INTERVAL 6 DAYS PRECEDING)
