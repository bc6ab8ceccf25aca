SELECT path, content IS NOT NULL AS fetched, octet_length(content) AS byte_count, sha256(content) AS sha256
FROM landed_pdfs
