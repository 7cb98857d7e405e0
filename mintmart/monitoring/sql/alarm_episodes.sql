WITH breaches AS (
    SELECT function_name, lower(metric_name) AS alarm, window_start, total AS level
    FROM alarm_errors_and_throttles
    UNION ALL
    SELECT function_name, 'duration-p95', window_start, p95_ms FROM alarm_duration_p95
),
marked AS (
    SELECT *,
        window_start - INTERVAL 5 MINUTE IS DISTINCT FROM lag(window_start) OVER (
            PARTITION BY function_name, alarm ORDER BY window_start
        ) AS opens
    FROM breaches
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY function_name, alarm ORDER BY window_start) AS episode
    FROM marked
)
SELECT function_name, alarm, min(window_start) AS started_at,
    max(window_start) + INTERVAL 5 MINUTE AS ended_at, count(*) AS periods, max(level) AS peak
FROM numbered
GROUP BY function_name, alarm, episode
