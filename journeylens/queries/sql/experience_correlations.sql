-- uses: current_calls
SELECT call_topic, count(*) AS call_count,
       round(nullif(corr(transfer, repeated), 'NaN'), 6) AS transfer_repeat_corr,
       round(nullif(corr(transfer, negative), 'NaN'), 6) AS transfer_negative_corr,
       round(nullif(corr(unresolved, repeated), 'NaN'), 6) AS unresolved_repeat_corr,
       round(nullif(corr(unresolved, negative), 'NaN'), 6) AS unresolved_negative_corr
FROM (SELECT call_topic, transferred::INT AS transfer, (NOT resolved)::INT AS unresolved,
             is_repeat_call::INT AS repeated, (sentiment_clean = 'negative')::INT AS negative
      FROM current_calls)
WHERE transfer + unresolved + repeated + negative IS NOT NULL
GROUP BY call_topic
