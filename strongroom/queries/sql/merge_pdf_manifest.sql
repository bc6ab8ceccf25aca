SELECT * FROM upserted_pdf_manifest
