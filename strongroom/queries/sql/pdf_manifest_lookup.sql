SELECT file_name, path, order_id AS manifest_order_id FROM new_pdfs LEFT JOIN curated_pdf_manifest USING (file_name)
