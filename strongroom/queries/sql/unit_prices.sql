SELECT delivered.order_item_id AS record_id, delivered.unit_price AS raw_value, cleaned.unit_price AS value
FROM raw_order_items AS delivered POSITIONAL JOIN cleaned_order_items AS cleaned
