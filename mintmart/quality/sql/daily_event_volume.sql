WITH days AS (
    SELECT inserted_at::DATE AS event_date, count(*) AS event_count FROM raw_events GROUP BY ALL
),
averaged AS (
    SELECT *, avg(event_count) OVER (
        ORDER BY event_date NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS rolling_avg
    FROM days
)
SELECT *,
    coalesce(rolling_avg > 0 AND abs(event_count / rolling_avg - 1) > 0.5 + 1e-12, false)
        AS is_anomaly
FROM averaged
