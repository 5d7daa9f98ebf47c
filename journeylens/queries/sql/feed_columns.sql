SELECT replace(table_name, '_raw', '') AS feed, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(data_type, ' ', 1)) END AS declared_type
FROM information_schema.columns
WHERE ends_with(table_name, '_raw') AND column_name NOT IN ('ingestion_timestamp', 'source_file')
