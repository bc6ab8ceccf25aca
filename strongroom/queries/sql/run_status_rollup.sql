WITH steps AS (
    SELECT job_id, run_id, task_id, count(*) AS tries,
           first(status ORDER BY coalesce(ended_at, started_at) DESC NULLS LAST, status DESC) AS outcome
    FROM (SELECT DISTINCT * FROM audit_log) GROUP BY ALL
)
SELECT job_id, run_id,
       CASE WHEN 'NO_OP' IN list(outcome) THEN 'NO_OP' WHEN 'FAILED' IN list(outcome) THEN 'FAILED'
            WHEN 'UPSTREAM_FAILED' IN list(outcome) THEN 'UPSTREAM_FAILED' ELSE 'SUCCESS' END AS status,
       count(*) AS step_count, sum(tries)::BIGINT AS attempts
FROM steps GROUP BY job_id, run_id
