WITH lags AS (
    SELECT source, (epoch_us(inserted_at) - epoch_us(order_ts)) / 1e6 AS seconds,
        count(*) OVER (PARTITION BY source) AS of_source
    FROM stg_order_created
)
SELECT source,
    CASE
        WHEN seconds IS NULL THEN 'unknown'
        WHEN seconds < 0 THEN 'negative'
        WHEN seconds < 60 THEN 'minute'
        WHEN seconds < 3600 THEN 'hour'
        WHEN seconds < 86400 THEN 'day'
        ELSE 'longer'
    END AS lag_bucket,
    count(*) AS orders, max(seconds) AS max_lag_seconds, count(*) / max(of_source) AS share
FROM lags
GROUP BY source, lag_bucket
