SELECT
    event_id, source, event_type, inserted_at, batch_id, sku,
    CASE WHEN produced_at IS NOT NULL THEN TRY_CAST(time_produced_at[:10] AS DATE) END
        AS production_date,
    quantity_produced, defect_rate_units, defect_rate_scale,
    defect_rate_units / pow(10, defect_rate_scale) AS defect_rate_estimate
FROM winning_events
WHERE event_type = 'ManufacturingBatch'
