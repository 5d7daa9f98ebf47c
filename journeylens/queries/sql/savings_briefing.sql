-- uses: top_opportunities
SELECT opportunity_rank, call_topic, estimated_savings, avoidable_calls, primary_lever, trend_7d,
       CASE sign(trend_7d) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'stable' END AS trend_direction,
       (trend_7d > 0) IS TRUE AS is_urgent,
       sum(estimated_savings) OVER () AS total_savings
FROM top_opportunities WHERE opportunity_rank <= 3
