SELECT sku, card_name, sport, player_name, team_name, parallel, print_run,
    inserted_at AS last_updated_at
FROM stg_card_catalog_entry_inserted
QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY inserted_at DESC NULLS FIRST, event_id DESC NULLS LAST
) = 1
