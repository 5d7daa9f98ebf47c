WITH versions AS (
    SELECT *, [plan_type, segment, state, zip_code] AS tracked FROM members_raw WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, ingestion_timestamp
        ORDER BY age DESC, gender DESC, plan_type DESC, tenure_months DESC, segment DESC, state DESC,
                 zip_code DESC) = 1
), openings AS (
    FROM versions
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY member_id ORDER BY ingestion_timestamp)
)
SELECT member_id, (row_number() OVER in_time)::INT AS version_no, plan_type, segment, state, zip_code,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM openings WINDOW in_time AS (PARTITION BY member_id ORDER BY ingestion_timestamp)
