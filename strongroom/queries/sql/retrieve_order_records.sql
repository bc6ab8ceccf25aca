WITH wanted AS (FROM curated_orders SEMI JOIN retrieval_requests USING (order_id))
SELECT order_id, 'order' AS record_type, order_id AS record_id, order_date AS record_date, order_total AS amount
FROM wanted
UNION ALL
SELECT order_id, 'customer', customer_id, created_date, NULL FROM wanted JOIN curated_customers USING (customer_id)
UNION ALL
SELECT order_id, CASE table_name WHEN 'order_items' THEN 'item' WHEN 'payments' THEN 'payment' ELSE 'return' END,
       record_id, day, worth
FROM order_details SEMI JOIN wanted USING (order_id)
UNION ALL
SELECT order_id, 'document', file_name, processed_at::DATE, NULL FROM stored_documents SEMI JOIN wanted USING (order_id)
