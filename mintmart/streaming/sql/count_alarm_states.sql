SELECT function_name, metric_name, window_start, total, samples,
    CASE WHEN total > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM metric_periods
WHERE metric_name IN ('Errors', 'Throttles')
