-- uses: top_opportunities
SELECT opportunity_rank, call_topic, call_volume,
       round(avoidable_calls_pct::DECIMAL(38, 6), 1)::DOUBLE AS avoidable_pct, estimated_savings, primary_lever
FROM top_opportunities WHERE opportunity_rank <= 10
