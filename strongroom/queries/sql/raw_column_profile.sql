WITH counts AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value FROM all_raw) GROUP BY ALL
    UNION ALL SELECT table_name, unnest(names), NULL, 0 FROM entities
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*'), n, 0))::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value)) AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM counts GROUP BY ALL
