SELECT 'orders' AS table_name, 'future_dated' AS rule_name, order_id AS record_id,
       'order_date is in the future' AS reason
FROM curated_orders WHERE order_date > DATE '2024-06-30'
UNION ALL
SELECT table_name, 'future_dated', record_id, 'payment_date is in the future'
FROM order_details WHERE table_name = 'payments' AND day > DATE '2024-06-30'
