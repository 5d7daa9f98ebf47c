SELECT *,
       CASE WHEN nps_score >= 9 THEN 'Promoter' WHEN nps_score >= 7 THEN 'Passive'
            ELSE 'Detractor' END AS nps_category,
       CASE WHEN csat_score >= 4 THEN 'Satisfied' WHEN csat_score >= 3 THEN 'Neutral'
            ELSE 'Dissatisfied' END AS csat_category,
       CASE WHEN effort_score <= 2 THEN 'Low Effort' WHEN effort_score <= 4 THEN 'Medium Effort'
            ELSE 'High Effort' END AS effort_category,
       nps_score >= 7 AND csat_score >= 3 AND effort_score <= 4 AS is_positive_experience
FROM surveys_raw
QUALIFY row_number() OVER (
    PARTITION BY survey_id
    ORDER BY ingestion_timestamp DESC, member_id DESC, survey_date DESC, nps_score DESC, csat_score DESC,
             effort_score DESC, feedback_text DESC, survey_type DESC, source_file DESC) = 1
