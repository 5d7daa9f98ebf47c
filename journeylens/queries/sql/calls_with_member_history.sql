-- uses: current_calls, member_history_scd2
SELECT call_id, c.member_id, call_timestamp, h.version_no, h.plan_type, h.segment,
       CASE WHEN h.version_no IS NOT NULL
            THEN [h.plan_type, h.segment] IS DISTINCT FROM [today.plan_type, today.segment] END AS changed_since
FROM current_calls c
LEFT JOIN member_history_scd2 h
    ON h.member_id = c.member_id AND h.valid_from <= call_timestamp AND (h.valid_to <= call_timestamp) IS NOT TRUE
LEFT JOIN (FROM member_history_scd2 WHERE is_current) today ON today.member_id = c.member_id
