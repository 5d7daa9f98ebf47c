-- uses: csv_typed_claims
SELECT * FROM claims_raw UNION ALL SELECT * FROM csv_typed_claims
