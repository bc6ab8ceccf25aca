SELECT payment_id,
       'amount=' || rtrim(rtrim(amount::VARCHAR, '0'), '.')
       || ' vs order_total=' || rtrim(rtrim(order_total::VARCHAR, '0'), '.') AS text
FROM cleaned_payments LEFT JOIN curated_orders USING (order_id)
