SELECT run_id, started_at,
       started_at::DATE + (7 - dayofweek(started_at::DATE))::INTEGER AS week_ending,
       DATE '2024-06-30' - started_at::DATE AS age_days,
       started_at::DATE < DATE '2024-04-02' AS expired
FROM audit_log
