-- uses: recent_leakage
SELECT failed_interaction_type AS digital_journey, call_topic AS resulting_call_topic,
       sum(leakage_count)::BIGINT AS total_leakage_calls,
       format('${:,.0f}', round(sum(total_cost), 6)) AS total_cost,
       round(avg(avg_handle_time)::DECIMAL(38, 6), 1)::DOUBLE AS avg_handle_time_min,
       round(avg(negative_sentiment_pct)::DECIMAL(38, 6), 1)::DOUBLE AS avg_negative_pct,
       count(DISTINCT year_month) AS months_active
FROM recent_leakage
GROUP BY failed_interaction_type, call_topic
ORDER BY total_leakage_calls DESC, digital_journey, resulting_call_topic NULLS FIRST
LIMIT 15
