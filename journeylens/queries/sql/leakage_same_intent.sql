-- uses: calls_with_failures
SELECT call_topic, count(*) AS total_calls, count(*) FILTER (is_digital_leakage) AS leaked_calls,
       count(*) FILTER (same_intent) AS same_intent_calls,
       100 * same_intent_calls / nullif(leaked_calls, 0) AS same_intent_pct,
       coalesce(sum(estimated_call_cost) FILTER (same_intent), 0) AS same_intent_cost
FROM (SELECT call_id, call_topic, is_digital_leakage, estimated_call_cost,
             bool_or(is_digital_leakage AND call_topic = CASE failed_interaction_type
                 WHEN 'id_card_download' THEN 'ID Card Request' WHEN 'bill_pay' THEN 'Billing Question'
                 WHEN 'claims_check' THEN 'Claims Status' WHEN 'benefits_lookup' THEN 'Benefits Info'
                 WHEN 'pharmacy_lookup' THEN 'Pharmacy Coverage' WHEN 'find_provider' THEN 'Provider Search'
                 ELSE 'Technical Support' END) AS same_intent
      FROM calls_with_failures GROUP BY 1, 2, 3, 4)
GROUP BY call_topic
