-- uses: repeat_calls_analysis
SELECT segment, plan_type, tenure_bucket, sum(total_calls)::BIGINT AS total_calls,
       sum(negative_calls)::BIGINT AS negative_calls, avg(negative_sentiment_pct) AS negative,
       avg(repeat_call_rate) AS repeats, sum(total_cost) AS cost
FROM repeat_calls_analysis
WHERE call_date >= DATE '2024-12-01'
GROUP BY segment, plan_type, tenure_bucket
HAVING round(negative, 6) > 30
