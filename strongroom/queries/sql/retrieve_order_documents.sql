SELECT request_id, order_id, held.customer_id, order_date, order_status, order_total, file_name, archive_path
FROM retrieval_requests JOIN curated_orders AS held USING (order_id) LEFT JOIN stored_documents USING (order_id)
