-- uses: negative_member_groups
SELECT segment, plan_type, tenure_bucket, total_calls, negative AS avg_negative_pct, repeats AS avg_repeat_rate,
       cost AS total_cost, round(repeats, 6) > 30 AS needs_root_cause, round(negative, 6) > 40 AS needs_intervention
FROM negative_member_groups
ORDER BY round(negative, 6) DESC, segment NULLS FIRST, plan_type NULLS FIRST, tenure_bucket NULLS FIRST
LIMIT 5
