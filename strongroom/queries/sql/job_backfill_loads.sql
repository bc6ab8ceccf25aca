WITH loads AS (
    SELECT table_name, ingest_date, if(count(*) = count(record_id), 'MERGED', 'REFUSED') AS status,
           count(*) AS raw_rows, count(*) - count(record_id) AS null_key_rows, count(DISTINCT record_id) AS keys
    FROM all_raw GROUP BY table_name, ingest_date
), merged AS (
    SELECT table_name, ingest_date, record_id FROM all_raw JOIN loads USING (table_name, ingest_date)
    WHERE status = 'MERGED'
), sizes AS (
    SELECT *, (SELECT count(DISTINCT record_id) FROM merged
               WHERE table_name = loads.table_name AND ingest_date <= loads.ingest_date) AS rows_after
    FROM loads
)
SELECT table_name, ingest_date, status, raw_rows, null_key_rows,
       rows_after - lag(rows_after, 1, 0) OVER (PARTITION BY table_name ORDER BY ingest_date) AS inserted,
       if(status = 'MERGED', keys - inserted, 0) AS updated, rows_after
FROM sizes
