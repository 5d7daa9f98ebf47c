SELECT *,
       CASE WHEN tenure_months < 6 THEN '0-6 months' WHEN tenure_months < 12 THEN '6-12 months'
            WHEN tenure_months < 24 THEN '1-2 years' WHEN tenure_months < 36 THEN '2-3 years'
            ELSE '3+ years' END AS tenure_bucket,
       CASE WHEN age < 65 THEN 'Under 65' WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84'
            ELSE '85+' END AS age_group,
       age IS NOT NULL AND gender IS NOT NULL AND plan_type IS NOT NULL AND state IS NOT NULL
           AS is_complete_profile,
       join_date AS member_since_date
FROM members_raw
QUALIFY row_number() OVER (
    PARTITION BY member_id
    ORDER BY ingestion_timestamp DESC, age DESC, gender DESC, plan_type DESC, tenure_months DESC, segment DESC,
             state DESC, zip_code DESC, join_date DESC, source_file DESC) = 1
