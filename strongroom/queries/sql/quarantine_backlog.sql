SELECT file_name, count(DISTINCT run_id) AS attempts,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at,
       first(status ORDER BY processed_at DESC, status DESC) AS last_status,
       DATE '2024-06-30' - min(processed_at)::DATE AS age_days
FROM pdf_index ANTI JOIN stored_documents USING (file_name) GROUP BY file_name
