SELECT * FROM curated_orders
