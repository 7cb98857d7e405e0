-- The rows of the modelled types, each with the reason why it is invalid, if it is.
WITH checked AS (
    SELECT *,
        CASE event_type
            WHEN 'OrderCreated' THEN CASE
                WHEN time_order_ts IS NOT NULL AND order_ts IS NULL THEN 'order_ts'
                WHEN number_quantity IS NOT NULL AND quantity IS NULL THEN 'quantity'
                WHEN number_price_units IS NOT NULL AND price_units IS NULL THEN 'price.units'
                WHEN number_price_scale IS NOT NULL AND price_scale IS NULL THEN 'price.scale'
            END
            WHEN 'CardCatalogEntryInserted' THEN CASE
                WHEN number_print_run IS NOT NULL AND print_run IS NULL THEN 'print_run'
            END
            ELSE CASE
                WHEN time_produced_at IS NOT NULL AND produced_at IS NULL THEN 'production_date'
                WHEN number_quantity_produced IS NOT NULL AND quantity_produced IS NULL
                    THEN 'quantity_produced'
                WHEN number_defect_rate_units IS NOT NULL AND defect_rate_units IS NULL
                    THEN 'defect_rate_estimate.units'
                WHEN number_defect_rate_scale IS NOT NULL AND defect_rate_scale IS NULL
                    THEN 'defect_rate_estimate.scale'
            END
        END AS unreadable
    FROM typed_events
    WHERE event_type IN ('OrderCreated', 'CardCatalogEntryInserted', 'ManufacturingBatch')
)
SELECT event_id, source, event_type, payload, inserted_at,
    CASE
        WHEN event_id IS NULL THEN 'no_event_id'
        WHEN inserted_at IS NULL THEN 'no_inserted_at'
        WHEN NOT is_object THEN 'not_object'
        WHEN encoding = 'base64' THEN 'undecoded'
        WHEN unreadable IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN reason = 'bad_value' THEN unreadable END AS bad_field,
    CASE event_type
        WHEN 'OrderCreated' THEN order_id WHEN 'ManufacturingBatch' THEN batch_id ELSE sku
    END AS business_key
FROM checked
