SELECT file_name, name_order_id, name_date FROM announced_names
