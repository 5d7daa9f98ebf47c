-- uses: top_opportunities
SELECT * EXCLUDE (overall_priority),
       row_number() OVER (PARTITION BY opportunity_rank ORDER BY overall_priority)::INT AS topic_priority,
       overall_priority
FROM (SELECT opportunity_rank, call_topic, primary_lever, action_id, action_text,
             estimated_savings * savings_share AS expected_savings, experience_gain, weeks_to_impact,
             row_number() OVER (ORDER BY round(expected_savings, 6) DESC, experience_gain DESC, weeks_to_impact,
                                         opportunity_rank, action_id)::INT AS overall_priority
      FROM top_opportunities JOIN action_playbook ON lever = primary_lever)
