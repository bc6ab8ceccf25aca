SELECT delivered.order_item_id AS record_id, delivered.quantity AS raw_value, cleaned.quantity AS value
FROM raw_order_items AS delivered POSITIONAL JOIN cleaned_order_items AS cleaned
