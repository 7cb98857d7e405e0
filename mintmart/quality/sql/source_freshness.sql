WITH readings AS (
    SELECT
        unnest(['2024-07-01 12:00:00+00', '2024-07-02 06:00:00+00', '2024-07-03 06:00:00+00'])
            ::TIMESTAMPTZ AS as_of,
        (SELECT max(inserted_at) FROM raw_events) AS max_inserted_at
)
SELECT *, (epoch_us(as_of) - epoch_us(max_inserted_at)) / 1e6 AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 48 * 3600 THEN 'error'
        WHEN age_seconds > 24 * 3600 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM readings
