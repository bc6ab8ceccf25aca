SELECT * FROM upserted_orders
