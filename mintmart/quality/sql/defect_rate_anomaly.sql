WITH days AS (
    SELECT production_date, count(*) AS batches,
        weighted_avg(defect_rate_estimate, quantity_produced) AS defect_rate
    FROM fct_batch_performance
    WHERE production_date IS NOT NULL AND quantity_produced > 0
        AND defect_rate_estimate BETWEEN 0 AND 1
    GROUP BY ALL
),
averaged AS (
    SELECT *, avg(defect_rate) OVER (
        ORDER BY production_date NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS rolling_avg
    FROM days
)
SELECT *,
    coalesce(rolling_avg > 0 AND abs(defect_rate / rolling_avg - 1) > 0.5 + 1e-12, false)
        AS is_anomaly
FROM averaged
