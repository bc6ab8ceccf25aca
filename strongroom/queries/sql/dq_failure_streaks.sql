WITH weeks AS (
    SELECT DISTINCT table_name, rule_name, record_id, week FROM weekly_failures WHERE record_id IS NOT NULL
), marked AS (
    SELECT *, lag(week) OVER (PARTITION BY table_name, rule_name, record_id ORDER BY week)
              IS DISTINCT FROM week - 7 AS starts
    FROM weeks
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY table_name, rule_name, record_id ORDER BY week) AS streak_no
    FROM marked
)
SELECT table_name, rule_name, record_id, streak_no, min(week) AS first_week, max(week) AS last_week,
       count(*) AS weeks, max(week) >= DATE '2024-06-23' AS is_open
FROM numbered GROUP BY ALL
