SELECT table_name, period, count(*) AS row_count, count(*) - count(worth) AS null_values,
       coalesce(sum(worth), 0) AS total
FROM (SELECT 'orders' AS table_name, period, order_total AS worth FROM documented_orders
      UNION ALL
      SELECT table_name, coalesce(period, 'unmatched'), worth
      FROM order_details LEFT JOIN documented_orders USING (order_id))
GROUP BY ALL
