WITH placed (table_name, period, cluster) AS (
    SELECT 'customers', 'all', customer_id FROM curated_customers
    UNION ALL SELECT 'orders', strftime(order_date, '%Y-%m'), customer_id FROM curated_orders
    UNION ALL SELECT 'order_items', 'all', order_id FROM curated_order_items
    UNION ALL SELECT 'payments', strftime(payment_date, '%Y-%m'), order_id FROM curated_payments
    UNION ALL SELECT 'returns', strftime(return_date, '%Y-%m'), order_id FROM curated_returns
    UNION ALL SELECT 'pdf_manifest', 'all', order_id FROM curated_pdf_manifest
)
SELECT table_name, coalesce(period, 'unknown') AS period, count(*) AS row_count,
       min(cluster) AS min_cluster, max(cluster) AS max_cluster
FROM placed GROUP BY ALL
