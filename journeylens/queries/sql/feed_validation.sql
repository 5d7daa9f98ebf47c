-- uses: line_fields, feed_columns
WITH lines AS (
    SELECT line_id, feed, file_name, line_no, fields[1] AS id, len(fields) = width AS is_whole
    FROM split_lines JOIN (SELECT feed, count(*) AS width FROM feed_columns GROUP BY feed) USING (feed)
    WHERE is_data
)
SELECT line_id, feed, file_name, line_no, 'field_count' AS violation, NULL AS column_name
FROM lines WHERE NOT is_whole
UNION ALL
SELECT line_id, lines.feed, file_name, line_no,
       CASE WHEN position = 1 AND id = '' THEN 'missing_key'
            WHEN NOT list_contains(valid_as, declared_type) THEN 'bad_type'
            WHEN declared_type IN ('int', 'double') AND NOT CASE column_name
                WHEN 'nps_score' THEN try_cast(text AS INT) BETWEEN 0 AND 10
                WHEN 'csat_score' THEN try_cast(text AS INT) BETWEEN 1 AND 5
                WHEN 'effort_score' THEN try_cast(text AS INT) BETWEEN 1 AND 7
                ELSE try_cast(text AS DOUBLE) >= 0 END THEN 'out_of_range' END AS violation,
       column_name
FROM lines JOIN feed_columns USING (feed) LEFT JOIN line_fields USING (line_id, position)
WHERE is_whole AND violation IS NOT NULL
