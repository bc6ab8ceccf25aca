SELECT delivered.customer_id AS record_id, delivered.country AS raw_value, cleaned.country AS value
FROM raw_customers AS delivered POSITIONAL JOIN cleaned_customers AS cleaned
