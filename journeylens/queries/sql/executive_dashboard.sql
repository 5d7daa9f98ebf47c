-- uses: costliest_journeys, savings_briefing, negative_emotion_segments, segment_actions, leaking_journeys
-- uses: leakage_summary, top_leaking_types, abandon_then_call, abandonment_hotspots, tenure_comparison
-- uses: new_vs_tenured_gap, last_week_summary, latest_kpi_health
SELECT 'costliest_journeys' AS report, 'question_1' AS section, count(*) AS row_count FROM costliest_journeys
UNION ALL SELECT 'savings_briefing', 'question_1', count(*) FROM savings_briefing
UNION ALL SELECT 'negative_emotion_segments', 'question_2', count(*) FROM negative_emotion_segments
UNION ALL SELECT 'segment_actions', 'question_2', count(*) FROM segment_actions
UNION ALL SELECT 'leaking_journeys', 'question_3', count(*) FROM leaking_journeys
UNION ALL SELECT 'leakage_summary', 'question_3', count(*) FROM leakage_summary
UNION ALL SELECT 'top_leaking_types', 'question_3', count(*) FROM top_leaking_types
UNION ALL SELECT 'abandon_then_call', 'question_4', count(*) FROM abandon_then_call
UNION ALL SELECT 'abandonment_hotspots', 'question_4', count(*) FROM abandonment_hotspots
UNION ALL SELECT 'tenure_comparison', 'question_5', count(*) FROM tenure_comparison
UNION ALL SELECT 'new_vs_tenured_gap', 'question_5', count(*) FROM new_vs_tenured_gap
UNION ALL SELECT 'last_week_summary', 'summary', count(*) FROM last_week_summary
UNION ALL SELECT 'latest_kpi_health', 'summary', count(*) FROM latest_kpi_health
