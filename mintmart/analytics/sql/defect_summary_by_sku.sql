SELECT sku, avg(defect_rate_estimate) AS avg_defect_rate,
    sum(quantity_produced)::BIGINT AS total_produced
FROM fct_batch_performance
GROUP BY sku
ORDER BY avg_defect_rate DESC NULLS FIRST
