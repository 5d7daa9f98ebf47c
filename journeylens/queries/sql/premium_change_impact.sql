-- uses: silver_enrollment, current_calls
WITH moves AS (
    SELECT member_id, enrollment_date, row_number() OVER () AS change_no,
           round(premium_amount - lag(premium_amount) OVER (
               PARTITION BY member_id ORDER BY enrollment_date, enrollment_id NULLS FIRST), 2) AS move
    FROM silver_enrollment
    WHERE member_id IS NOT NULL AND enrollment_date IS NOT NULL AND premium_amount IS NOT NULL
)
SELECT CASE WHEN move > 50 THEN 'Up over $50' WHEN move > 0 THEN 'Up to $50 more'
            WHEN move = 0 THEN 'Unchanged' ELSE 'Down' END AS premium_move,
       count(DISTINCT change_no) AS changes,
       count(*) FILTER (call_date < enrollment_date) AS calls_before,
       count(*) FILTER (call_date >= enrollment_date) AS calls_after,
       100 * count(*) FILTER (call_date < enrollment_date AND sentiment_clean = 'negative')
           / nullif(calls_before, 0) AS negative_pct_before,
       100 * count(*) FILTER (call_date >= enrollment_date AND sentiment_clean = 'negative')
           / nullif(calls_after, 0) AS negative_pct_after,
       100 * (calls_after - calls_before) / nullif(calls_before, 0) AS call_change_pct
FROM moves m
LEFT JOIN current_calls c ON c.member_id = m.member_id AND call_date - enrollment_date BETWEEN -30 AND 29
WHERE move IS NOT NULL
GROUP BY premium_move
