SELECT now.order_id, now.ingest_date, now.source_updated_at, now.order_status,
       was.ingest_date AS replaced_ingest_date, was.source_updated_at AS replaced_updated_at,
       was.order_status AS replaced_status,
       now.ingest_date = (SELECT max(ingest_date) FROM raw_orders WHERE order_id = now.order_id) AS still_current
FROM order_winners AS now
ASOF JOIN order_winners AS was ON now.order_id = was.order_id AND now.ingest_date > was.ingest_date
WHERE now.source_updated_at < was.source_updated_at
