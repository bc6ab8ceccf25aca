WITH known AS (
    SELECT file_name FROM curated_pdf_manifest UNION SELECT file_name FROM landed_pdfs
    UNION SELECT file_name FROM pdf_index
), counted AS (
    SELECT file_name,
           (SELECT order_id FROM curated_pdf_manifest WHERE file_name = known.file_name) AS manifest_order_id,
           (SELECT count(*) FROM landed_pdfs WHERE file_name = known.file_name) AS landed_copies,
           (SELECT count(*) FROM pdf_index WHERE file_name = known.file_name) AS index_rows
    FROM known
)
SELECT *, CASE WHEN file_name NOT IN (SELECT file_name FROM curated_pdf_manifest) THEN 'UNLISTED'
               WHEN file_name IN (SELECT file_name FROM stored_documents) THEN if(landed_copies > 0, 'RESENT', 'ARCHIVED')
               WHEN landed_copies > 0 THEN 'WAITING' WHEN index_rows > 0 THEN 'REJECTED' ELSE 'MISSING' END AS state
FROM counted
