SELECT table_name, record_id, order_id, if(order_date < DATE '2023-07-01', 'COLD', 'ACTIVE') AS tier
FROM (SELECT table_name, record_id, order_id FROM order_details
      UNION ALL SELECT 'orders', order_id, order_id FROM curated_orders)
LEFT JOIN curated_orders USING (order_id)
