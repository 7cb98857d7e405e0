-- The copy of each event that counts, with the number of its copies.
SELECT *, count(*) OVER (PARTITION BY event_type, event_id) AS copies
FROM typed_events
QUALIFY row_number() OVER (
    PARTITION BY event_type, event_id
    ORDER BY inserted_at DESC NULLS FIRST, payload DESC NULLS LAST, source DESC NULLS LAST
) = 1
