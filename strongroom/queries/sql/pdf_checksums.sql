SELECT path, sha256(content) AS sha256, octet_length(content) AS byte_count,
       count(*) OVER alike AS copies, min(path) OVER alike AS first_path
FROM landed_pdfs WHERE content IS NOT NULL WINDOW alike AS (PARTITION BY content)
