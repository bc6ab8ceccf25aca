WITH waiting AS (
    SELECT table_name, cells[2] AS order_id, min(ingest_date) AS since
    FROM all_raw WHERE names[2] = 'order_id' AND cells[2] IS NOT NULL GROUP BY ALL
), arrivals AS (
    SELECT order_id, min(ingest_date) AS arrived FROM raw_orders GROUP BY order_id
)
SELECT table_name, if(arrived IS NULL, -1, greatest(arrived - since, 0)) AS wait_days, count(*) AS order_ids
FROM waiting LEFT JOIN arrivals USING (order_id) GROUP BY ALL
