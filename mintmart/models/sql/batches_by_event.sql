-- The manufacturing fact with the id of each row's event.
SELECT event_id, batch_id, sku, production_date, quantity_produced, defect_rate_estimate,
    quantity_produced * defect_rate_estimate AS estimated_defects,
    quantity_produced - estimated_defects AS estimated_good_units,
    inserted_at AS event_inserted_at
FROM stg_manufacturing_batch
