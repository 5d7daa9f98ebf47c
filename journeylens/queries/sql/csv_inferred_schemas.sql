-- uses: line_fields, feed_columns
WITH headers AS (
    SELECT feed, delivered_at, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS header
    FROM (FROM split_lines WHERE line_no = 1
          QUALIFY row_number() OVER (PARTITION BY feed, delivered_at ORDER BY file_name, line_text) = 1)
), inferred AS (
    SELECT feed, delivered_at, position,
           CASE WHEN bool_and('int' IN valid_as) THEN 'int' WHEN bool_and('bigint' IN valid_as) THEN 'bigint'
                WHEN bool_and('double' IN valid_as) THEN 'double' WHEN bool_and('date' IN valid_as) THEN 'date'
                WHEN bool_and(list_has_any(valid_as, ['date', 'timestamp'])) THEN 'timestamp'
                WHEN bool_and('boolean' IN valid_as) THEN 'boolean' END AS narrowest
    FROM line_fields GROUP BY feed, delivered_at, position
)
SELECT feed, delivered_at, position AS column_position, header AS column_name,
       coalesce(narrowest, 'string') AS inferred_type, declared_type,
       inferred_type IS DISTINCT FROM declared_type AS drifted
FROM headers LEFT JOIN inferred USING (feed, delivered_at, position) LEFT JOIN feed_columns USING (feed, position)
