SELECT path, octet_length(content) AS size_bytes, file_name FROM landed_pdfs WHERE content IS NOT NULL
