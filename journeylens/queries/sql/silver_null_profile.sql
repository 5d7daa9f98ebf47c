-- uses: silver_members, silver_claims, silver_call_center, silver_digital_interactions, silver_surveys
-- uses: silver_pharmacy, silver_enrollment
SELECT table_name, column_name, total_records - filled AS null_count, total_records,
       100 * null_count / total_records AS null_pct
FROM (
    SELECT 'members_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_members
    UNION ALL BY NAME
    SELECT 'claims_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_claims
    UNION ALL BY NAME
    SELECT 'call_center_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_call_center
    UNION ALL BY NAME
    SELECT 'digital_interactions_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*))
    FROM silver_digital_interactions
    UNION ALL BY NAME
    SELECT 'surveys_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_surveys
    UNION ALL BY NAME
    SELECT 'pharmacy_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_pharmacy
    UNION ALL BY NAME
    SELECT 'enrollment_clean' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM silver_enrollment
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_records))))
WHERE filled < total_records
