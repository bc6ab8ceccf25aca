SELECT payment_id, amount, order_total, amount NOT BETWEEN order_total - 1 AND order_total + 1 AS disagrees
FROM cleaned_payments LEFT JOIN curated_orders USING (order_id)
