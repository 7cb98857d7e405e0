SELECT 'quantity' AS column_name, event_id, order_id, sku, quantity, price_amount
FROM stg_order_created WHERE quantity < 0
UNION ALL
SELECT 'price_amount', event_id, order_id, sku, quantity, price_amount
FROM stg_order_created WHERE price_amount < 0
