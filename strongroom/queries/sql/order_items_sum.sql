SELECT order_id, sum(worth) AS items_sum, rtrim(rtrim(items_sum::DECIMAL(38, 9)::VARCHAR, '0'), '.') AS items_sum_text
FROM order_details WHERE table_name = 'order_items' GROUP BY order_id
