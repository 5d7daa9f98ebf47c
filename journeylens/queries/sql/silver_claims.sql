SELECT *,
       EXISTS (FROM members_raw m WHERE m.member_id = c.member_id) AS member_exists,
       CASE WHEN claim_amount < 100 THEN 'Low (<$100)' WHEN claim_amount < 1000 THEN 'Medium ($100-$1K)'
            WHEN claim_amount < 10000 THEN 'High ($1K-$10K)' ELSE 'Very High (>$10K)' END AS claim_amount_category,
       (approval_time_days <= 2) IS TRUE AS is_fast_approval,
       (approval_time_days > 14) IS TRUE AS is_delayed_approval,
       strftime(claim_date, '%Y-%m') AS claim_year_month
FROM claims_raw c
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, claim_date DESC, claim_type DESC, claim_amount DESC,
             status DESC, approval_time_days DESC, denial_reason DESC, source_file DESC) = 1
