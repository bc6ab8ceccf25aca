SELECT *, TIMESTAMP '2024-07-01' AS _curated_at FROM cleaned_customers
