SELECT sport, parallel, count(*) AS batches, sum(quantity_produced)::BIGINT AS total_produced,
    avg(defect_rate_estimate) AS avg_defect_rate,
    weighted_avg(defect_rate_estimate, quantity_produced) AS weighted_defect_rate
FROM fct_batch_performance LEFT JOIN dim_card USING (sku)
WHERE quantity_produced > 0 AND defect_rate_estimate BETWEEN 0 AND 1
GROUP BY ALL
