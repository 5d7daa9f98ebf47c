-- uses: top_opportunities
SELECT * FROM top_opportunities WHERE round(trend_7d, 6) > 10
