SELECT table_name, ingest_date, count(*) AS null_key_rows FROM all_raw WHERE record_id IS NULL GROUP BY ALL
