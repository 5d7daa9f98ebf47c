-- uses: repeat_calls_analysis
WITH cohorts AS (
    SELECT tenure_bucket, avg(repeat_call_rate) AS repeats, avg(negative_sentiment_pct) AS negative,
           sum(total_cost) / sum(total_calls) AS cost
    FROM repeat_calls_analysis
    WHERE call_date >= DATE '2024-12-01' AND tenure_bucket IN ('0-6 months', '3+ years')
    GROUP BY tenure_bucket
), gaps AS (
    SELECT round(repeats - lead(repeats) OVER new_first, 6) AS repeat_rate_gap,
           round(negative - lead(negative) OVER new_first, 6) AS negative_pct_gap,
           round(cost - lead(cost) OVER new_first, 6) AS cost_per_call_gap
    FROM cohorts WINDOW new_first AS (ORDER BY tenure_bucket)
)
SELECT *, repeat_rate_gap > 5 AS repeat_flag, negative_pct_gap > 5 AS negative_flag,
       (cost_per_call_gap > 2) IS TRUE AS cost_flag, repeat_flag OR negative_flag AS recommend_onboarding
FROM gaps WHERE repeat_rate_gap IS NOT NULL
