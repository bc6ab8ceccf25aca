SELECT file_name, order_id, min(processed_at) AS orphaned_at,
       if(count(ingest_date) > 0, 'VALID', 'ORPHAN') AS status, min(ingest_date) AS order_first_load
FROM pdf_index LEFT JOIN raw_orders USING (order_id)
WHERE pdf_index.status = 'ORPHAN' AND order_id IS NOT NULL GROUP BY file_name, order_id
