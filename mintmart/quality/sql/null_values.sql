WITH tested AS (
    SELECT 'stg_order_created' AS model, sku, inserted_at, unnest([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN price_amount IS NULL THEN 'price_amount' END]) AS column_name
    FROM stg_order_created
    UNION ALL
    SELECT 'stg_card_catalog_entry_inserted', sku, inserted_at, unnest([
        CASE WHEN event_id IS NULL THEN 'event_id' END, CASE WHEN sku IS NULL THEN 'sku' END])
    FROM stg_card_catalog_entry_inserted
    UNION ALL
    SELECT 'stg_manufacturing_batch', sku, inserted_at, unnest([
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN batch_id IS NULL THEN 'batch_id' END])
    FROM stg_manufacturing_batch
    UNION ALL
    SELECT 'dim_card', sku, last_updated_at, 'sku' FROM dim_card WHERE sku IS NULL
    UNION ALL
    SELECT 'fct_orders', sku, event_inserted_at, 'order_id' FROM fct_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'fct_batch_performance', sku, event_inserted_at, 'batch_id'
    FROM fct_batch_performance WHERE batch_id IS NULL
)
SELECT model, column_name, sku, inserted_at FROM tested WHERE column_name IS NOT NULL
