SELECT file_name,
       'archive/pdfs/' || name_date[1:4] || '/' || name_date[5:6] || '/' || name_order_id || '/' || file_name AS archive_path,
       'quarantine/pdfs/' || file_name AS quarantine_path
FROM announced_names
