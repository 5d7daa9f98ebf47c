-- uses: silver_call_center
SELECT segment, plan_type, total_calls,
       round(repeats::DECIMAL(38, 6), 1)::DOUBLE AS avg_repeat_rate,
       round(negative::DECIMAL(38, 6), 1)::DOUBLE AS avg_negative_pct
FROM (SELECT segment, plan_type, count(*) AS total_calls,
             100 * count(*) FILTER (is_repeat_call) / total_calls AS repeats,
             100 * count(*) FILTER (sentiment_clean = 'negative') / total_calls AS negative
      FROM silver_call_center WHERE call_date >= DATE '2024-12-01' GROUP BY segment, plan_type)
