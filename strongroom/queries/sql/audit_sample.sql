SELECT order_id, period, row_number() OVER (PARTITION BY period ORDER BY sha256('audit-1:' || order_id)) AS draw_no,
       count(*) OVER (PARTITION BY period) AS population, documents
FROM documented_orders QUALIFY draw_no <= 25
