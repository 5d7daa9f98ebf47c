-- uses: current_week_leakage, trending_up_opportunities, high_risk_segments, member_journey_timeline, executive_kpis
SELECT 'digital_call_leakage' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM digital_call_leakage
UNION ALL SELECT 'repeat_calls_analysis', 'table', count(*) FROM repeat_calls_analysis
UNION ALL SELECT 'top_opportunities', 'table', count(*) FROM top_opportunities
UNION ALL SELECT 'member_journey_timeline', 'table', count(*) FROM member_journey_timeline
UNION ALL SELECT 'executive_kpis', 'table', count(*) FROM executive_kpis
UNION ALL SELECT 'current_week_leakage', 'view', count(*) FROM current_week_leakage
UNION ALL SELECT 'trending_up_opportunities', 'view', count(*) FROM trending_up_opportunities
UNION ALL SELECT 'high_risk_segments', 'view', count(*) FROM high_risk_segments
