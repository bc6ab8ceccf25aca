SELECT path, line_no, table_name, fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3,
       fields[4] AS field_4, fields[5] AS field_5, fields[6] AS field_6, DATE '2024-06-30' AS ingest_date
FROM loaded_lines
