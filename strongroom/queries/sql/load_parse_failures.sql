SELECT table_name, column_name, record_id, ingest_date, raw_value
FROM (SELECT delivered.table_name, delivered.record_id, delivered.ingest_date, unnest(delivered.names) AS column_name,
             unnest(delivered.cells) AS raw_value, unnest(cleaned.cells) AS value
      FROM all_raw AS delivered POSITIONAL JOIN all_cleaned AS cleaned)
WHERE raw_value IS NOT NULL AND value IS NULL
