SELECT production_date, source, count(*) AS batches,
    sum(quantity_produced)::BIGINT AS total_produced,
    sum(quantity_produced * defect_rate_estimate) AS estimated_defects
FROM stg_manufacturing_batch
GROUP BY ALL
