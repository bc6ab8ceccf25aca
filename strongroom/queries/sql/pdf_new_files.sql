SELECT *, (SELECT count(*) FROM pdf_index WHERE file_name = new_pdfs.file_name) AS earlier_rows FROM new_pdfs
