-- uses: silver_enrollment, current_calls
SELECT change_reason, count(DISTINCT [enrollment_id]) AS plan_changes,
       count(*) FILTER (call_date < enrollment_date) AS calls_before,
       count(*) FILTER (call_date >= enrollment_date) AS calls_after,
       100 * count(*) FILTER (call_date < enrollment_date AND sentiment_clean = 'negative')
           / nullif(calls_before, 0) AS negative_pct_before,
       100 * count(*) FILTER (call_date >= enrollment_date AND sentiment_clean = 'negative')
           / nullif(calls_after, 0) AS negative_pct_after,
       100 * (calls_after - calls_before) / nullif(calls_before, 0) AS call_change_pct
FROM silver_enrollment e
LEFT JOIN current_calls c ON c.member_id = e.member_id AND call_date - enrollment_date BETWEEN -30 AND 29
WHERE is_plan_change AND e.member_id IS NOT NULL AND enrollment_date IS NOT NULL
GROUP BY change_reason
