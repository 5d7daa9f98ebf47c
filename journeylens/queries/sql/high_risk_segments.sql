-- uses: repeat_calls_analysis
SELECT plan_type, segment, count(*) AS call_count, avg(repeat_call_rate) AS avg_repeat_rate,
       avg(negative_sentiment_pct) AS avg_negative_pct, sum(total_cost) AS total_cost
FROM repeat_calls_analysis
GROUP BY plan_type, segment
HAVING round(avg_repeat_rate, 6) > 30 OR round(avg_negative_pct, 6) > 40
