SELECT file_name, path, order_id AS manifest_order_id,
       EXISTS (FROM curated_orders WHERE order_id = announced.order_id) AS order_exists
FROM new_pdfs LEFT JOIN curated_pdf_manifest AS announced USING (file_name)
