-- uses: top_opportunities
SELECT opportunity_rank, call_topic, call_volume, avoidable_calls, estimated_savings, total_cost, trend_7d,
       primary_lever
FROM top_opportunities WHERE opportunity_rank <= 5
