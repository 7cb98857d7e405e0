SELECT source, event_type, max(inserted_at) AS latest_event_ts,
    date_diff('hour', latest_event_ts::TIMESTAMP, TIMESTAMP '2024-07-01 06:00:00')
        AS hours_since_latest_event,
    coalesce(hours_since_latest_event > 48, false) AS freshness_violated,
    count(*) FILTER (
        inserted_at >= '2024-06-30 06:00:00+00' AND inserted_at < '2024-07-01 06:00:00+00'
    ) AS rows_last_24h
FROM raw_events
GROUP BY source, event_type
