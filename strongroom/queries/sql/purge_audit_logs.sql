SELECT * FROM audit_log WHERE started_at IS NULL OR started_at::DATE >= DATE '2024-04-02'
