SELECT week_ending, table_name, rule_name, count(*) AS failure_count
FROM (SELECT *, checked_at::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS week_ending FROM dq_failures) GROUP BY ALL
