SELECT delivered.order_id AS record_id, delivered.order_total AS raw_value,
       rtrim(rtrim(cleaned.order_total::VARCHAR, '0'), '.') AS value
FROM raw_orders AS delivered POSITIONAL JOIN cleaned_orders AS cleaned
