WITH accounts (model, layer, materialized, input_rows, row_count, distinct_keys) AS (
    SELECT 'stg_order_created', 'silver', 'view',
        (SELECT count(*) FROM raw_events WHERE event_type = 'OrderCreated'),
        count(*), count(DISTINCT event_id)
    FROM stg_order_created
    UNION ALL
    SELECT 'stg_card_catalog_entry_inserted', 'silver', 'view',
        (SELECT count(*) FROM raw_events WHERE event_type = 'CardCatalogEntryInserted'),
        count(*), count(DISTINCT event_id)
    FROM stg_card_catalog_entry_inserted
    UNION ALL
    SELECT 'stg_manufacturing_batch', 'silver', 'view',
        (SELECT count(*) FROM raw_events WHERE event_type = 'ManufacturingBatch'),
        count(*), count(DISTINCT event_id)
    FROM stg_manufacturing_batch
    UNION ALL
    SELECT 'dim_card', 'gold', 'table',
        (SELECT count(*) FROM stg_card_catalog_entry_inserted),
        count(*), count(DISTINCT sku)
    FROM dim_card
    UNION ALL
    SELECT 'fct_orders', 'gold', 'table',
        (SELECT count(*) FROM stg_order_created),
        count(*), count(DISTINCT order_id)
    FROM fct_orders
    UNION ALL
    SELECT 'fct_batch_performance', 'gold', 'table',
        (SELECT count(*) FROM stg_manufacturing_batch),
        count(*), count(DISTINCT batch_id)
    FROM fct_batch_performance
)
SELECT * FROM accounts
