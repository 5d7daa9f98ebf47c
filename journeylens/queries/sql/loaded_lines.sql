-- uses: line_fields, feed_columns
SELECT l.line_id, l.feed, l.delivered_at, l.file_name,
       list(if(list_contains(valid_as, declared_type), text, NULL) ORDER BY position) AS cells
FROM split_lines l JOIN feed_columns USING (feed) LEFT JOIN line_fields USING (line_id, position)
WHERE is_data
GROUP BY ALL
