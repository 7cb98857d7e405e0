SELECT event_id, 'backfill' AS source, event_type, payload, inserted_at
FROM event_journal AS j
WHERE NOT EXISTS (
    SELECT 1 FROM raw_events AS r
    WHERE r.event_type IS NOT DISTINCT FROM j.event_type
        AND r.event_id IS NOT DISTINCT FROM j.event_id
)
QUALIFY row_number() OVER (
    PARTITION BY event_type, event_id ORDER BY inserted_at DESC NULLS FIRST, journal_id DESC
) = 1
