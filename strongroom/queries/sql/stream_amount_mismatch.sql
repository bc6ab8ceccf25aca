SELECT payment_id, order_id, amount, order_total FROM curated_payments JOIN curated_orders USING (order_id)
WHERE amount NOT BETWEEN order_total - 1 AND order_total + 1
