SELECT * FROM dq_failures UNION ALL SELECT *, 'run-1', TIMESTAMPTZ '2024-07-01 00:00:00+00' FROM curated_failures
