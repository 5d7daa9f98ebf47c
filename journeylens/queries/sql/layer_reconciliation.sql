-- uses: executive_kpis, top_opportunities, repeat_calls_analysis, digital_call_leakage
WITH totals(source, call_rows, leakage_rows, total_cost) AS (
    SELECT 'silver_call_center', count(*), count(*) FILTER (is_digital_leakage), coalesce(sum(estimated_call_cost), 0)
    FROM silver_call_center
    UNION ALL
    SELECT 'executive_kpis', coalesce(sum(total_calls), 0), coalesce(sum(digital_leakage_calls), 0),
           coalesce(sum(estimated_daily_call_cost), 0)
    FROM executive_kpis
    UNION ALL
    SELECT 'top_opportunities', coalesce(sum(call_volume), 0), coalesce(sum(avoidable_calls), 0),
           coalesce(sum(total_cost), 0)
    FROM top_opportunities
    UNION ALL
    SELECT 'repeat_calls_analysis', coalesce(sum(total_calls), 0), NULL, coalesce(sum(total_cost), 0)
    FROM repeat_calls_analysis
    UNION ALL
    SELECT 'digital_call_leakage', NULL, coalesce(sum(leakage_count), 0), NULL FROM digital_call_leakage
)
SELECT source, call_rows::BIGINT AS call_rows, leakage_rows::BIGINT AS leakage_rows, total_cost,
       (SELECT (t.call_rows = s.call_rows AND t.leakage_rows = s.leakage_rows
                AND abs(t.total_cost - s.total_cost) <= 1e-6 * abs(s.total_cost)) IS NOT FALSE
        FROM totals s WHERE s.source = 'silver_call_center') AS agrees
FROM totals t
