-- uses: members_after_loading as members_raw, calls_after_loading as call_center_raw
-- uses: interactions_after_loading as digital_interactions_raw, claims_after_loading as claims_raw
-- uses: surveys_after_loading as surveys_raw, fills_after_loading as pharmacy_raw, member_journey_timeline
SELECT * FROM member_journey_timeline
