SELECT function_name, metric_name, window_start, total, samples
FROM metric_periods
WHERE metric_name IN ('Errors', 'Throttles') AND total > 0
