SELECT production_date, count(*) AS batches, sum(quantity_produced)::BIGINT AS total_produced,
    sum(quantity_produced * defect_rate_estimate) AS estimated_defects,
    sum(quantity_produced * (1 - defect_rate_estimate)) AS estimated_good_units,
    sum(quantity_produced * (1 - defect_rate_estimate))
        / nullif(sum(quantity_produced) FILTER (defect_rate_estimate IS NOT NULL), 0) AS efficiency
FROM stg_manufacturing_batch
GROUP BY production_date
