SELECT * FROM dq_failures QUALIFY checked_at = max(checked_at) OVER (PARTITION BY run_id)
