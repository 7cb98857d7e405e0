WITH seen AS (
    SELECT event_type, inserted_at, event_id, 'journal' AS side, NULL AS source FROM event_journal
    UNION ALL
    SELECT event_type, inserted_at, event_id, 'raw', source FROM raw_events
)
SELECT event_type, inserted_at::DATE AS event_date,
    count(DISTINCT event_id) FILTER (side = 'journal') AS journal_events,
    count(DISTINCT event_id) FILTER (side = 'raw') AS raw_events_seen,
    count(DISTINCT event_id) FILTER (side = 'raw' AND source IS DISTINCT FROM 'backfill')
        AS live_events,
    journal_events - raw_events_seen AS gap
FROM seen
GROUP BY event_type, event_date
