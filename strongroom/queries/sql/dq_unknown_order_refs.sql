SELECT table_name, record_id, order_id,
       (SELECT min(known.order_id) FROM curated_orders AS known
        WHERE upper(regexp_replace(known.order_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
            = upper(regexp_replace(detail.order_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS suggested_order_id
FROM order_details AS detail
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM curated_orders)
