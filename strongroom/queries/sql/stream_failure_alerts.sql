SELECT table_name, rule_name, record_id, min(checked_at) AS first_seen, max(checked_at) AS last_seen,
       count(*) AS log_rows, first(reason ORDER BY checked_at DESC, reason DESC) AS last_reason
FROM dq_failures WHERE record_id IS NOT NULL GROUP BY ALL
