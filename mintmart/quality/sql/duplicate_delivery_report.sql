WITH copies_of AS (
    SELECT event_type, min(inserted_at)::DATE AS event_date, count(*) AS copies
    FROM raw_events
    WHERE event_id IS NOT NULL
    GROUP BY event_type, event_id
)
SELECT event_type, event_date, count(*) AS events, sum(copies)::BIGINT AS deliveries,
    count(*) FILTER (copies > 1) AS repeated_events, max(copies) AS max_copies,
    (sum(copies) - count(*)) / sum(copies) AS duplicate_share
FROM copies_of
GROUP BY event_type, event_date
