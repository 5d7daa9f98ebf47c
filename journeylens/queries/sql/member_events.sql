-- uses: calls_with_failures, silver_surveys, silver_claims, silver_pharmacy
SELECT member_id, interaction_timestamp AS event_timestamp, 'digital' AS event_type,
       interaction_type AS event_subtype, outcome AS event_outcome, is_failure AS is_negative_event,
       NULL::VARCHAR AS event_details, interaction_id AS source_id
FROM silver_digital_interactions
UNION ALL
SELECT member_id, call_timestamp, 'call', call_topic, sentiment_clean, (sentiment_clean = 'negative') IS TRUE,
       'Handle Time: ' || handle_time_minutes || ' min', call_id
FROM calls_with_failures
UNION ALL
SELECT member_id, to_timestamp(epoch(survey_date)), 'survey', survey_type, nps_category,
       nps_category = 'Detractor', 'NPS: ' || nps_score, survey_id
FROM silver_surveys
UNION ALL
SELECT member_id, to_timestamp(epoch(claim_date)), 'claim', claim_type, status, (status = 'Denied') IS TRUE,
       'Amount: $' || claim_amount, claim_id
FROM silver_claims
UNION ALL
SELECT member_id, to_timestamp(epoch(fill_date)), 'pharmacy', drug_name, if(denied_flag, 'Denied', 'Filled'),
       denied_flag,
       -- From ten million up, Spark writes a number like 3.0E9.
       'Copay: $' || if(abs(copay_amount) < 1e7, copay_amount::VARCHAR,
                        regexp_replace(printf('%.14E', copay_amount), '(\.\d+?)0*E\+0?', '\1E')),
       rx_id
FROM silver_pharmacy
