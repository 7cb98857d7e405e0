SELECT event_id, batch_id, sku, production_date, defect_rate_estimate
FROM stg_manufacturing_batch
WHERE defect_rate_estimate NOT BETWEEN 0 AND 1
