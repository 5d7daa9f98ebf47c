-- uses: top_opportunities
SELECT opportunity_rank, call_topic AS journey, call_volume AS total_calls, avoidable_calls,
       round(avoidable_calls_pct::DECIMAL(38, 6), 1)::DOUBLE AS avoidable_pct,
       format('${:,.0f}', round(estimated_savings, 6)) AS estimated_savings,
       format('${:,.0f}', round(total_cost, 6)) AS total_cost,
       round(avg_handle_time::DECIMAL(38, 6), 1)::DOUBLE AS avg_handle_time_min,
       round(negative_sentiment_pct::DECIMAL(38, 6), 1)::DOUBLE AS negative_sentiment_pct,
       round(trend_7d::DECIMAL(38, 6), 1)::DOUBLE AS trend_7d_pct,
       primary_lever AS recommended_action
FROM top_opportunities WHERE opportunity_rank <= 3
