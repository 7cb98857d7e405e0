SELECT event_type, inserted_at::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_ids,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM raw_events
GROUP BY event_type, event_date
