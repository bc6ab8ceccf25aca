SELECT table_name, count(*) AS files, count(*) FILTER (verdict = 'MALFORMED') AS refused_files,
       (SELECT count(*) FROM loaded_lines WHERE table_name = delivered.table_name) AS row_count,
       (SELECT count(DISTINCT fields[1]) FROM loaded_lines WHERE table_name = delivered.table_name) AS distinct_keys
FROM file_verdicts AS delivered GROUP BY table_name
