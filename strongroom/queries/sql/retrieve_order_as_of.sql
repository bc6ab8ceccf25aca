SELECT request_id, asked.order_id, ingest_date, order_date, order_status, order_total,
       (SELECT count(DISTINCT later.ingest_date) FROM raw_orders AS later
        WHERE later.order_id = asked.order_id AND later.ingest_date > asked.day) AS later_loads
FROM (SELECT *, requested_at::DATE AS day FROM retrieval_requests WHERE order_id IS NOT NULL) AS asked
LEFT JOIN order_winners AS held ON held.order_id = asked.order_id AND held.ingest_date <= asked.day
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingest_date DESC) = 1
