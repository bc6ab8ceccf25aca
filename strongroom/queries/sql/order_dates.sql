SELECT delivered.order_id AS record_id, delivered.order_date AS raw_value, cleaned.order_date AS value
FROM raw_orders AS delivered POSITIONAL JOIN cleaned_orders AS cleaned
