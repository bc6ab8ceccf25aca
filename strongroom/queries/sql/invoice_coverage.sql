SELECT period, count(*) AS order_count, count(*) FILTER (documents > 0) AS covered_orders,
       covered_orders / order_count AS coverage,
       coalesce(sum(order_total) FILTER (documents = 0), 0) AS uncovered_total
FROM documented_orders GROUP BY period
