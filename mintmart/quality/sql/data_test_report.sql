WITH offenders (model, column_name, test, found) AS (
    SELECT model, column_name, 'not_null', 1 FROM null_values
    UNION ALL
    SELECT model, column_name, 'unique', 1 FROM repeated_keys
    UNION ALL
    SELECT 'stg_order_created', column_name, 'non_negative', 1 FROM negative_amounts
    UNION ALL
    SELECT 'stg_order_created', 'status', 'accepted_values', 1 FROM unknown_statuses
    UNION ALL
    SELECT 'stg_manufacturing_batch', 'defect_rate_estimate', 'defect_rate_between_zero_one', 1
    FROM impossible_defect_rates
    UNION ALL
    SELECT model, 'sku', 'relationships', 1 FROM facts_without_card
    UNION ALL
    SELECT 'raw_events', 'inserted_at', 'volume_anomaly', 1 FROM volume_anomaly
)
SELECT model, column_name, test, count(found) AS failures, count(found) = 0 AS passed
FROM declared_tests LEFT JOIN offenders USING (model, column_name, test)
GROUP BY model, column_name, test
