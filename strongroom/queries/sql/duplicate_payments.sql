SELECT payment_id, order_id, amount, payment_date, lag(payment_id) OVER alike AS previous_payment_id,
       payment_date - lag(payment_date) OVER alike AS days_apart
FROM curated_payments
WHERE payment_status = 'PAID' AND order_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
WINDOW alike AS (PARTITION BY order_id, amount ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3
