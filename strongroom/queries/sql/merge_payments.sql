SELECT * FROM upserted_payments
