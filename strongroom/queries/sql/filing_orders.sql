SELECT file_name, order_id, coalesce(nullif(order_id, ''), name_order_id) AS filed_order_id FROM announced_names
