SELECT * FROM upserted_order_items
