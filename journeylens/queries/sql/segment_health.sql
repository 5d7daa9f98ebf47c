-- uses: repeat_calls_analysis
SELECT segment, plan_type, sum(total_calls)::BIGINT AS total_calls,
       round(avg(repeat_call_rate)::DECIMAL(38, 6), 1)::DOUBLE AS avg_repeat_rate,
       round(avg(negative_sentiment_pct)::DECIMAL(38, 6), 1)::DOUBLE AS avg_negative_pct
FROM repeat_calls_analysis WHERE call_date >= DATE '2024-12-01' GROUP BY segment, plan_type
