SELECT function_name, window_start, samples, p95_ms
FROM metric_periods
WHERE metric_name = 'Duration' AND p95_ms > 25000
