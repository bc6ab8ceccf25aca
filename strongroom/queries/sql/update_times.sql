SELECT delivered.order_id AS record_id, delivered.source_updated_at AS raw_value, cleaned.source_updated_at AS value
FROM raw_orders AS delivered POSITIONAL JOIN cleaned_orders AS cleaned
