-- uses: current_calls, silver_surveys
WITH dated AS (FROM current_calls WHERE call_date IS NOT NULL),
grid AS (
    SELECT call_topic, unnest((SELECT list(DISTINCT call_date) FROM dated)) AS call_date
    FROM (SELECT DISTINCT call_topic FROM dated WHERE call_topic IS NOT NULL)
), series(metric, call_topic, metric_date, metric_value) AS (
    SELECT 'topic_calls', call_topic, call_date, count(ingestion_timestamp)::DOUBLE
    FROM grid LEFT JOIN dated USING (call_topic, call_date) GROUP BY call_topic, call_date
    UNION ALL
    SELECT 'negative_pct', NULL, call_date, 100 * count(*) FILTER (sentiment_clean = 'negative') / count(*)
    FROM dated GROUP BY call_date
    UNION ALL
    SELECT 'effort_score', NULL, survey_date, avg(effort_score)
    FROM silver_surveys WHERE survey_date IS NOT NULL AND effort_score IS NOT NULL GROUP BY survey_date
)
SELECT p.*, avg(b.metric_value) AS baseline_mean, stddev_samp(b.metric_value) AS baseline_stddev,
       (p.metric_value - baseline_mean) / baseline_stddev AS z_score, if(z_score > 0, 'up', 'down') AS direction
FROM series p
JOIN series b ON b.metric = p.metric AND b.call_topic IS NOT DISTINCT FROM p.call_topic
             AND p.metric_date - b.metric_date BETWEEN 1 AND 7
GROUP BY p.metric, p.call_topic, p.metric_date, p.metric_value
HAVING count(*) >= 3 AND baseline_stddev > 0.000001 AND round(abs(z_score), 6) > 2
