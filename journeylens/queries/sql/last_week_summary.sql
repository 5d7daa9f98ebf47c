-- uses: executive_kpis
SELECT call_date, total_calls,
       round(repeat_call_pct::DECIMAL(38, 6), 1)::DOUBLE AS repeat_call_pct,
       round(negative_emotion_pct::DECIMAL(38, 6), 1)::DOUBLE AS negative_emotion_pct,
       round(digital_success_rate::DECIMAL(38, 6), 1)::DOUBLE AS digital_success_rate,
       round(digital_leakage_rate::DECIMAL(38, 6), 1)::DOUBLE AS digital_leakage_rate,
       round(avg_handle_time::DECIMAL(38, 6), 1)::DOUBLE AS avg_handle_time_min,
       format('${:,.0f}', round(estimated_daily_call_cost, 6)) AS daily_cost,
       top_3_topics
FROM executive_kpis WHERE call_date >= DATE '2024-12-24'
