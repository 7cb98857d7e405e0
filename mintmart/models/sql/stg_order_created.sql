SELECT
    event_id, source, event_type, inserted_at, order_id, order_ts, customer_id, sku, quantity,
    price_units, price_scale, price_units / pow(10, price_scale) AS price_amount, status
FROM winning_events
WHERE event_type = 'OrderCreated'
