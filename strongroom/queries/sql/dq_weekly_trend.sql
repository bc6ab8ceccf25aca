WITH weeks AS (
    SELECT week + 7 AS week_ending, table_name, rule_name,
           count(*) AS failure_count, count(DISTINCT record_id) AS distinct_records
    FROM weekly_failures GROUP BY ALL
)
SELECT now.*, now.failure_count - coalesce(was.failure_count, 0) AS count_change
FROM weeks AS now LEFT JOIN weeks AS was
    ON was.week_ending = now.week_ending - 7 AND was.table_name = now.table_name AND was.rule_name = now.rule_name
