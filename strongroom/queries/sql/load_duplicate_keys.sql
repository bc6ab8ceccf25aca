SELECT table_name, ingest_date, record_id, count(*) AS row_count, count(DISTINCT cells) AS variants
FROM all_cleaned WHERE record_id IS NOT NULL GROUP BY ALL HAVING row_count > 1
