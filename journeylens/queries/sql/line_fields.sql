-- uses: split_lines
SELECT line_id, feed, delivered_at, position, text,
       CASE WHEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
                THEN ['int', 'bigint', 'double', 'string']
            WHEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
                THEN ['bigint', 'double', 'string']
            WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN ['double', 'string']
            WHEN try_cast(text AS DATE)::VARCHAR = text AND length(text) = 10 THEN ['date', 'string']
            WHEN try_cast(text AS TIMESTAMP)::VARCHAR = text AND length(text) = 19 THEN ['timestamp', 'string']
            WHEN lower(text) IN ('true', 'false') THEN ['boolean', 'string']
            ELSE ['string'] END AS valid_as
FROM (SELECT *, unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM split_lines WHERE is_data)
WHERE text <> ''
