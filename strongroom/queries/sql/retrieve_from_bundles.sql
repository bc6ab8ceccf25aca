WITH asked AS (
    SELECT request_id, order_id FROM retrieval_requests
    UNION
    SELECT request_id, held.order_id FROM retrieval_requests JOIN curated_orders AS held USING (customer_id)
    WHERE coalesce(date_from, date_to) IS NULL
       OR order_date BETWEEN coalesce(date_from, order_date) AND coalesce(date_to, order_date)
)
SELECT file_name, order_id, requests, if(path IS NULL, 'MISSING', 'RESTORED') AS state,
       if(path IS NULL, NULL, 'restore/' || order_id || '/' || file_name) AS restore_path,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM stored_documents JOIN (SELECT order_id, count(*) AS requests FROM asked GROUP BY order_id) USING (order_id)
LEFT JOIN stored_objects ON path = archive_path
