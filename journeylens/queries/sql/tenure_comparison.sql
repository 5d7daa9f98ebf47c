-- uses: repeat_calls_analysis
SELECT tenure_bucket, sum(total_calls)::BIGINT AS total_calls,
       round(avg(repeat_call_rate)::DECIMAL(38, 6), 1)::DOUBLE AS avg_repeat_rate,
       round(avg(negative_sentiment_pct)::DECIMAL(38, 6), 1)::DOUBLE AS avg_negative_pct,
       round(avg(resolution_rate)::DECIMAL(38, 6), 1)::DOUBLE AS avg_resolution_rate,
       format('${:,.0f}', round(sum(total_cost), 6)) AS total_cost,
       CASE tenure_bucket WHEN '0-6 months' THEN 1 WHEN '6-12 months' THEN 2 WHEN '1-2 years' THEN 3
            WHEN '2-3 years' THEN 4 WHEN '3+ years' THEN 5 ELSE 0 END AS tenure_order
FROM repeat_calls_analysis WHERE call_date >= DATE '2024-12-01' GROUP BY tenure_bucket
