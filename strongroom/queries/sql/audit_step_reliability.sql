WITH steps AS (
    SELECT job_id, task_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failed_attempts,
           list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)) AS seconds
    FROM (SELECT DISTINCT * FROM audit_log) WHERE task_id IS NOT NULL AND ended_at >= started_at GROUP BY ALL
)
SELECT job_id, task_id, attempts, failed_attempts, seconds[(attempts + 1) // 2] AS median_seconds,
       seconds[(95 * attempts + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM steps
