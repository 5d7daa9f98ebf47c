SELECT 'members' AS feed, member_id AS id, ingestion_timestamp FROM members_raw
UNION ALL SELECT 'claims', claim_id, ingestion_timestamp FROM claims_raw
UNION ALL SELECT 'call_center', call_id, ingestion_timestamp FROM call_center_raw
UNION ALL SELECT 'digital_interactions', interaction_id, ingestion_timestamp FROM digital_interactions_raw
UNION ALL SELECT 'surveys', survey_id, ingestion_timestamp FROM surveys_raw
UNION ALL SELECT 'pharmacy', rx_id, ingestion_timestamp FROM pharmacy_raw
UNION ALL SELECT 'enrollment', enrollment_id, ingestion_timestamp FROM enrollment_raw
