SELECT delivered.customer_id AS record_id, delivered.email AS raw_value, cleaned.email AS value
FROM raw_customers AS delivered POSITIONAL JOIN cleaned_customers AS cleaned
