SELECT path, string_split(path, '/')[-1] AS file_name, path LIKE '%.pdf' AS is_pdf FROM landing_objects
