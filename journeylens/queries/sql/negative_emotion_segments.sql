-- uses: negative_member_groups
SELECT segment, plan_type, tenure_bucket, total_calls, negative_calls,
       round(negative::DECIMAL(38, 6), 1)::DOUBLE AS avg_negative_pct,
       round(repeats::DECIMAL(38, 6), 1)::DOUBLE AS avg_repeat_rate,
       format('${:,.0f}', round(cost, 6)) AS total_cost
FROM negative_member_groups
ORDER BY round(negative, 6) DESC, total_calls DESC,
         segment NULLS FIRST, plan_type NULLS FIRST, tenure_bucket NULLS FIRST
LIMIT 10
