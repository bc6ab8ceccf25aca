WITH writes (run_id, log, written_at, valid_file) AS (
    SELECT run_id, 'failures', checked_at, NULL FROM dq_failures
    UNION ALL SELECT run_id, 'index', processed_at, if(status = 'VALID', file_name, NULL) FROM pdf_index
    UNION ALL SELECT run_id, 'audit', NULL, NULL FROM audit_log
)
SELECT run_id, count(*) FILTER (log = 'audit') AS audit_rows, count(*) FILTER (log = 'failures') AS failure_rows,
       count(*) FILTER (log = 'index') AS index_rows, count(DISTINCT valid_file) AS valid_files,
       min(written_at) AS first_write, max(written_at) AS last_write, audit_rows = 0 AS unaudited
FROM writes GROUP BY run_id
