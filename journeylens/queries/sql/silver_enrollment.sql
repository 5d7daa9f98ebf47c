SELECT *,
       CASE WHEN premium_amount = 0 THEN 'Zero Premium' WHEN premium_amount < 100 THEN 'Low (<$100)'
            WHEN premium_amount < 200 THEN 'Medium ($100-$200)' ELSE 'High (>$200)' END AS premium_category,
       change_type = 'change' AS is_plan_change,
       strftime(enrollment_date, '%Y-%m') AS enrollment_year_month
FROM enrollment_raw
QUALIFY row_number() OVER (
    PARTITION BY enrollment_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, enrollment_date DESC, plan_type DESC, premium_amount DESC,
             change_type DESC, change_reason DESC, source_file DESC) = 1
