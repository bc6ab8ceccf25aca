SELECT table_name, record_id,
       if(was.cells IS NULL, 'INSERT', 'UPDATE') AS change_type,
       if(was.cells IS NULL, NULL, array_to_string(
           [now.names[i] FOR i IN range(1, 7) IF was.cells[i] IS DISTINCT FROM now.cells[i]], ',')) AS changed_columns,
       len([i FOR i IN range(1, 7) IF was.cells[i] IS NOT NULL AND now.cells[i] IS NULL]) AS nulled_columns
FROM all_curated AS now LEFT JOIN all_earlier AS was USING (table_name, record_id)
WHERE was.cells IS DISTINCT FROM now.cells
