-- Each consumer's metrics per five minutes.
SELECT function_name, metric_name, time_bucket(INTERVAL 5 MINUTE, recorded_at) AS window_start,
    sum(metric_value) AS total, count(*) AS samples, quantile_cont(metric_value, 0.95) AS p95_ms
FROM consumer_metrics
WHERE isfinite(metric_value)
GROUP BY ALL
