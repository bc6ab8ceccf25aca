WITH afterwards AS (
    SELECT 'orders' AS table_name, order_id AS record_id, order_id, ingest_date, order_total AS amount FROM merged_orders
    UNION ALL SELECT 'order_items', order_item_id, order_id, ingest_date, unit_price FROM merged_order_items
    UNION ALL SELECT 'payments', payment_id, order_id, ingest_date, amount FROM merged_payments
    UNION ALL SELECT 'returns', return_id, order_id, ingest_date, refund_amount FROM merged_returns
), beforehand AS (
    SELECT table_name, record_id, if(order_date < DATE '2023-07-01', 'COLD', 'ACTIVE') AS tier_before
    FROM (SELECT table_name, record_id, order_id FROM order_details
          UNION ALL SELECT 'orders', order_id, order_id FROM curated_orders)
    LEFT JOIN curated_orders USING (order_id)
)
SELECT table_name, record_id, order_id, tier_before, if(order_date < DATE '2023-07-01', 'COLD', 'ACTIVE') AS tier,
       afterwards.ingest_date = DATE '9999-12-31' AS merged, amount
FROM afterwards LEFT JOIN beforehand USING (table_name, record_id) LEFT JOIN merged_orders USING (order_id)
