SELECT request_id, held.order_id, customer_id, order_date, order_status, order_total, documents
FROM retrieval_requests JOIN documented_orders AS held USING (customer_id)
WHERE coalesce(date_from, date_to) IS NULL
   OR order_date BETWEEN coalesce(date_from, order_date) AND coalesce(date_to, order_date)
