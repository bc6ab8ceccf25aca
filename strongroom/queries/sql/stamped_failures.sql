SELECT *, 'run-1' AS run_id, TIMESTAMP '2024-07-01' AS checked_at
FROM curated_failures WHERE rule_name = 'null_mandatory_field' AND table_name = 'orders'
