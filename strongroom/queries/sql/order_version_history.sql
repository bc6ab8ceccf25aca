WITH starts AS (
    FROM order_winners
    QUALIFY lag([customer_id, order_date::VARCHAR, order_status, order_total::VARCHAR])
                OVER (PARTITION BY order_id ORDER BY ingest_date)
            IS DISTINCT FROM [customer_id, order_date::VARCHAR, order_status, order_total::VARCHAR]
)
SELECT order_id, row_number() OVER by_load AS version_no, customer_id, order_date, order_status, order_total,
       ingest_date AS valid_from, lead(ingest_date) OVER by_load AS valid_to
FROM starts WINDOW by_load AS (PARTITION BY order_id ORDER BY ingest_date)
