SELECT
    event_id, source, event_type, inserted_at,
    sku, card_name, sport, player_name, team_name, parallel, print_run
FROM winning_events
WHERE event_type = 'CardCatalogEntryInserted'
