SELECT order_id, event_id, order_ts, customer_id, sku, quantity, order_total, status,
    event_inserted_at, count(*) OVER (PARTITION BY order_id) AS event_count
FROM orders_by_event
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY event_inserted_at DESC NULLS FIRST, event_id DESC NULLS LAST
) = 1
