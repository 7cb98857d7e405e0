WITH winners AS (
    SELECT * FROM classified_events
    QUALIFY row_number() OVER (
        PARTITION BY event_type, event_id
        ORDER BY inserted_at DESC NULLS FIRST, payload DESC NULLS LAST
    ) = 1
)
SELECT bad.event_type, bad.event_id, bad.inserted_at, bad.business_key,
    good.event_id AS corrected_by, good.inserted_at AS corrected_at
FROM winners AS bad
LEFT JOIN (SELECT * FROM winners WHERE reason IS NULL) AS good
    ON good.event_type = bad.event_type AND good.business_key = bad.business_key
    AND good.inserted_at > bad.inserted_at
WHERE bad.reason = 'bad_value'
QUALIFY row_number() OVER (
    PARTITION BY bad.event_type, bad.event_id ORDER BY good.inserted_at, good.event_id
) = 1
