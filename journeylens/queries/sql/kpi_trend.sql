-- uses: executive_kpis
SELECT call_date, total_calls, repeat_call_pct, negative_emotion_pct, digital_success_rate, estimated_daily_call_cost
FROM executive_kpis WHERE call_date >= DATE '2024-12-01'
