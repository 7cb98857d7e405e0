WITH entries AS (
    SELECT *, to_json([card_name, sport, player_name, team_name, parallel, print_run::VARCHAR]) AS card
    FROM stg_card_catalog_entry_inserted
    WHERE sku IS NOT NULL AND inserted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, inserted_at ORDER BY event_id DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM entries
    QUALIFY card IS DISTINCT FROM lag(card) OVER (PARTITION BY sku ORDER BY inserted_at)
)
SELECT sku, (row_number() OVER in_time)::INTEGER AS version,
    card_name, sport, player_name, team_name, parallel, print_run,
    inserted_at AS valid_from,
    lead(inserted_at) OVER in_time AS valid_to,
    lead(inserted_at) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY sku ORDER BY inserted_at)
