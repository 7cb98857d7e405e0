WITH found AS (
    SELECT event_type, event_id, field_path, is_required, f.json_type AS declared_type,
        json_type(CASE WHEN json_valid(payload) THEN payload END, '$.' || field_path) AS kind,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
            ELSE nullif(lower(kind), 'null')
        END AS found_type
    FROM raw_events JOIN payload_fields AS f USING (event_type)
)
SELECT DISTINCT event_type, event_id, field_path,
    CASE WHEN found_type IS NULL THEN 'missing' ELSE 'wrong_type' END AS violation, found_type
FROM found
WHERE found_type <> declared_type OR (found_type IS NULL AND is_required)
