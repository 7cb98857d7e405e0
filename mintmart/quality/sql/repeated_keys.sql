WITH key_values (model, column_name, key_value) AS (
    SELECT 'stg_order_created', 'event_id', event_id FROM stg_order_created
    UNION ALL
    SELECT 'stg_card_catalog_entry_inserted', 'event_id', event_id
    FROM stg_card_catalog_entry_inserted
    UNION ALL
    SELECT 'stg_manufacturing_batch', 'event_id', event_id FROM stg_manufacturing_batch
    UNION ALL
    SELECT 'dim_card', 'sku', sku FROM dim_card
    UNION ALL
    SELECT 'fct_orders', 'order_id', order_id FROM fct_orders
    UNION ALL
    SELECT 'fct_batch_performance', 'batch_id', batch_id FROM fct_batch_performance
)
SELECT model, column_name, key_value, count(*) AS n_records
FROM key_values
GROUP BY ALL
HAVING count(key_value) > 1
