-- uses: feed_columns, silver_claims, current_calls, silver_digital_interactions, silver_surveys, silver_pharmacy
-- uses: silver_enrollment
WITH facts(feed, member_id) AS (
    SELECT 'claims', member_id FROM silver_claims
    UNION ALL SELECT 'call_center', member_id FROM current_calls
    UNION ALL SELECT 'digital_interactions', member_id FROM silver_digital_interactions
    UNION ALL SELECT 'surveys', member_id FROM silver_surveys
    UNION ALL SELECT 'pharmacy', member_id FROM silver_pharmacy
    UNION ALL SELECT 'enrollment', member_id FROM silver_enrollment
), checked AS (
    SELECT *, EXISTS (FROM members_raw m WHERE m.member_id = facts.member_id) AS known FROM facts
)
SELECT feed, count(known) AS total_records,
       count(known) - count(member_id) AS null_member_records,
       count(member_id) FILTER (NOT known) AS unknown_member_records,
       count(DISTINCT member_id) FILTER (NOT known) AS unknown_members,
       100 * (null_member_records + unknown_member_records) / nullif(total_records, 0) AS orphan_pct
FROM (SELECT DISTINCT feed FROM feed_columns WHERE feed <> 'members') LEFT JOIN checked USING (feed)
GROUP BY feed
