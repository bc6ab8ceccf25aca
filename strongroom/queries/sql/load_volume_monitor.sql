WITH counts AS (
    SELECT entities.table_name, days.ingest_date,
           (SELECT count(*) FROM all_raw
            WHERE table_name = entities.table_name AND ingest_date = days.ingest_date) AS row_count
    FROM entities, (SELECT DISTINCT ingest_date FROM all_raw) AS days
), compared AS (
    SELECT *, if(count(*) OVER recent = 4, median(row_count) OVER recent, NULL) AS baseline
    FROM counts
    WINDOW recent AS (PARTITION BY table_name ORDER BY ingest_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'MISSING' WHEN baseline IS NULL THEN 'NO_BASELINE'
               WHEN 2 * row_count < baseline THEN 'LOW' WHEN row_count > 2 * baseline THEN 'HIGH'
               ELSE 'OK' END AS flag
FROM compared
