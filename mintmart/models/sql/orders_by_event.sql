-- The order fact with the id of each row's event.
SELECT event_id, order_id, order_ts, customer_id, sku, quantity, price_amount AS unit_price,
    price_amount * quantity AS order_total, status, inserted_at AS event_inserted_at
FROM stg_order_created
