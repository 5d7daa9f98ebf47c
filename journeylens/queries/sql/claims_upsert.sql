-- uses: csv_typed_claims, silver_claims
SELECT merged.*,
       CASE WHEN stored.claim_id IS NULL THEN 'inserted'
            WHEN (merged.member_id, merged.claim_date, merged.claim_type, merged.claim_amount, merged.status,
                  merged.approval_time_days, merged.denial_reason) IS DISTINCT FROM
                 (stored.member_id, stored.claim_date, stored.claim_type, stored.claim_amount, stored.status,
                  stored.approval_time_days, stored.denial_reason) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (FROM (FROM claims_raw UNION ALL FROM csv_typed_claims)
      WHERE claim_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY claim_id
          ORDER BY ingestion_timestamp DESC, member_id DESC, claim_date DESC, claim_type DESC, claim_amount DESC,
                   status DESC, approval_time_days DESC, denial_reason DESC, source_file DESC) = 1) merged
LEFT JOIN silver_claims AS stored ON stored.claim_id = merged.claim_id
