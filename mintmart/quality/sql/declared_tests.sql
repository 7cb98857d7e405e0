SELECT * FROM (VALUES
    ('raw_events', 'inserted_at', 'volume_anomaly'),
    ('stg_order_created', 'event_id', 'not_null'),
    ('stg_order_created', 'event_id', 'unique'),
    ('stg_order_created', 'order_id', 'not_null'),
    ('stg_order_created', 'quantity', 'not_null'),
    ('stg_order_created', 'quantity', 'non_negative'),
    ('stg_order_created', 'price_amount', 'not_null'),
    ('stg_order_created', 'price_amount', 'non_negative'),
    ('stg_order_created', 'status', 'accepted_values'),
    ('stg_card_catalog_entry_inserted', 'event_id', 'not_null'),
    ('stg_card_catalog_entry_inserted', 'event_id', 'unique'),
    ('stg_card_catalog_entry_inserted', 'sku', 'not_null'),
    ('stg_manufacturing_batch', 'event_id', 'not_null'),
    ('stg_manufacturing_batch', 'event_id', 'unique'),
    ('stg_manufacturing_batch', 'batch_id', 'not_null'),
    ('stg_manufacturing_batch', 'defect_rate_estimate', 'defect_rate_between_zero_one'),
    ('dim_card', 'sku', 'not_null'),
    ('dim_card', 'sku', 'unique'),
    ('fct_orders', 'order_id', 'not_null'),
    ('fct_orders', 'order_id', 'unique'),
    ('fct_orders', 'sku', 'relationships'),
    ('fct_batch_performance', 'batch_id', 'not_null'),
    ('fct_batch_performance', 'batch_id', 'unique'),
    ('fct_batch_performance', 'sku', 'relationships')
) AS tests (model, column_name, test)
