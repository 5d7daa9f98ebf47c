-- uses: member_events
SELECT coalesce(event_type, 'none') AS bad_experience_in, count(*) AS surveys, avg(nps) AS avg_nps,
       100 * avg((nps <= 6)::INT) AS detractor_pct, avg(effort) AS avg_effort
FROM (SELECT DISTINCT survey_id, event_type, if(nps_score BETWEEN 0 AND 10, nps_score, NULL) AS nps,
             if(effort_score BETWEEN 1 AND 7, effort_score, NULL) AS effort
      FROM silver_surveys s
      LEFT JOIN (FROM member_events WHERE is_negative_event AND event_type <> 'survey') e
          ON e.member_id = s.member_id
          AND epoch_us(survey_date) - epoch_us(event_timestamp) BETWEEN 1 AND 7 * 86400000000
      WHERE s.member_id IS NOT NULL AND survey_date IS NOT NULL)
GROUP BY event_type
