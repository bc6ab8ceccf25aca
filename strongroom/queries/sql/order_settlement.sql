WITH sums AS (
    SELECT order_id, order_total,
           (SELECT coalesce(sum(quantity * unit_price), 0) FROM curated_order_items
            WHERE order_id = settled.order_id) AS items_sum,
           (SELECT coalesce(sum(amount), 0) FROM curated_payments
            WHERE order_id = settled.order_id AND payment_status = 'PAID') AS paid_sum,
           (SELECT coalesce(sum(refund_amount), 0) FROM curated_returns WHERE order_id = settled.order_id) AS refund_sum
    FROM curated_orders AS settled
)
SELECT *, CASE WHEN order_total IS NULL THEN 'UNKNOWN' WHEN paid_sum < order_total - 1 THEN 'UNDERPAID'
               WHEN paid_sum > order_total + 1 THEN 'OVERPAID' ELSE 'SETTLED' END AS state,
       refund_sum > paid_sum + 1 AS over_refunded
FROM sums
